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
, known AS (
    SELECT DISTINCT domain FROM hourly WHERE domain IS NOT NULL AND page_id IS NOT NULL
), bots AS (
    SELECT hr, domain, count(*) AS n FROM hourly
    WHERE is_bot AND domain IS NOT NULL AND ts IS NOT NULL GROUP BY hr, domain
), req AS (
    SELECT request_id,
           make_timestamp((epoch_us(requested_at) // 3600000000) * 3600000000) - INTERVAL 7 HOUR AS ws
    FROM api_requests WHERE path = '/api/bot-pages-by-domain'
)
SELECT r.request_id, b.domain, sum(b.n)::BIGINT AS created_by_bots
FROM req r JOIN bots b ON b.hr >= r.ws AND b.hr < r.ws + INTERVAL 6 HOUR
WHERE b.domain IN (SELECT domain FROM known)
GROUP BY r.request_id, b.domain
HAVING sum(b.n) > 0
