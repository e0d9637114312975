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
, ua AS (
SELECT hr, user_id,
       first(user_name ORDER BY log_time DESC, log_partition DESC, log_offset DESC) AS user_name,
       count(*) AS page_count
FROM hourly WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND ts IS NOT NULL
  AND hr >= TIMESTAMP '2024-05-15 03:00:00' AND hr < TIMESTAMP '2024-05-15 09:00:00'
GROUP BY hr, user_id
)
SELECT hr AS time_window_start, user_id AS id, user_name AS name, page_count
FROM ua ORDER BY hr, user_id
