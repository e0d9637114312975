-- One row per log position (copies of a record are whole-row copies), with the event time
-- read as ISO 8601 (no zone means UTC) and its UTC hour.
WITH rec AS (
    SELECT DISTINCT * FROM page_creations
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(created_at,
                '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$')
                                THEN created_at ELSE created_at || 'Z' END AS TIMESTAMPTZ)
        END AS ts
    FROM rec
), hourly AS (
    SELECT *,
        make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS hr,
        make_timestamp(epoch_us(ts)) AS event_time,
        make_timestamp(epoch_us(log_time)) AS log_ts
    FROM timed
)
, pages AS (
    SELECT page_id,
           first(domain ORDER BY log_time, log_partition, log_offset) AS domain,
           first(page_title ORDER BY log_time, log_partition, log_offset) AS page_title
    FROM hourly WHERE page_id IS NOT NULL GROUP BY page_id
), req AS (
    SELECT request_id, url_decode(substr(path, length('/api/page/') + 1)) AS page_id
    FROM api_requests
    WHERE starts_with(path, '/api/page/') AND length(path) > length('/api/page/')
)
SELECT r.request_id, r.page_id, p.page_id IS NOT NULL AS found, p.domain, p.page_title
FROM req r LEFT JOIN pages p ON p.page_id = r.page_id
