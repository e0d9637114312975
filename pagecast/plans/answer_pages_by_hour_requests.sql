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
, counts AS (
    SELECT hr, domain, count(*) AS page_count FROM hourly
    WHERE domain IS NOT NULL AND ts IS NOT NULL GROUP BY hr, domain
), req AS (
    SELECT request_id,
           make_timestamp((epoch_us(requested_at) // 3600000000) * 3600000000) - INTERVAL 7 HOUR AS ws
    FROM api_requests WHERE path = '/api/pages-by-hour'
)
, hours AS (
    SELECT r.request_id, r.ws + INTERVAL (i) HOUR AS time_start FROM req r, range(6) t(i)
)
SELECT h.request_id, h.time_start,
       coalesce(list(map([c.domain], [c.page_count]) ORDER BY c.domain)
                FILTER (WHERE c.domain IS NOT NULL), []) AS statistics
FROM hours h LEFT JOIN counts c ON c.hr = h.time_start
GROUP BY h.request_id, h.time_start
