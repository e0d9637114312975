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
), weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week
    FROM hourly WHERE user_id IS NOT NULL AND ts IS NOT NULL
), first_weeks AS (
    SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_users FROM first_weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS active_users, any_value(cohort_users) AS cohort_users
FROM weeks JOIN first_weeks USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later
