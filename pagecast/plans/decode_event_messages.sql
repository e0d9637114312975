-- One row per log position; fields read from JSON objects only, a value of the wrong JSON
-- type giving null for that field.
WITH rec AS (
    SELECT DISTINCT log_partition, log_offset, log_time, value FROM event_messages
), obj AS (
    SELECT *, coalesce(json_valid(value) AND json_type(value) = 'OBJECT', false) AS ok FROM rec
)
SELECT log_partition, log_offset, make_timestamp(epoch_us(log_time)) AS log_time,
       CASE WHEN ok AND json_type(value, '$.user_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(value, '$.user_id') END AS user_id,
       CASE WHEN ok AND json_type(value, '$.user_name') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(value, '$.user_name') END AS user_name,
       CASE WHEN ok AND json_type(value, '$.domain') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(value, '$.domain') END AS domain,
       CASE WHEN ok AND json_type(value, '$.created_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(value, '$.created_at') END AS created_at,
       CASE WHEN ok AND json_type(value, '$.created_ts') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(value, '$.created_ts') END AS created_ts,
       CASE WHEN ok AND json_type(value, '$.page_title') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(value, '$.page_title') END AS page_title,
       CASE WHEN ok AND json_type(value, '$.is_bot') = 'BOOLEAN' THEN json_extract(value, '$.is_bot')::BOOLEAN END AS is_bot,
       CASE WHEN ok AND json_type(value, '$.page_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract_string(value, '$.page_id') END AS page_id
FROM obj
