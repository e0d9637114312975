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
, uh AS (
    SELECT hr, user_id, first(user_name ORDER BY log_time, log_partition, log_offset) AS user_name,
           count(*) AS page_count
    FROM hourly WHERE domain IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY hr, user_id
), req AS (
    SELECT request_id,
           make_timestamp((epoch_us(requested_at) // 3600000000) * 3600000000) - INTERVAL 7 HOUR AS ws
    FROM api_requests WHERE path = '/api/top-users'
)
, totals AS (
    SELECT r.request_id, u.user_id, sum(u.page_count)::BIGINT AS pages_created,
           first(u.user_name ORDER BY u.hr DESC) AS user_name, min(u.hr) AS first_hour
    FROM req r JOIN uh u ON u.hr >= r.ws AND u.hr < r.ws + INTERVAL 6 HOUR
    GROUP BY r.request_id, u.user_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY pages_created DESC, first_hour, user_id) AS rank
    FROM totals
)
SELECT request_id, rank::INTEGER AS rank, user_id, user_name, pages_created
FROM ranked WHERE rank <= 20
