-- Windows of valid report requests: query values percent-decoded (first pair of a name wins),
-- hours 6 for the six-hour reports, the active-users reference time its `now` (ISO 8601, no zone
-- means UTC) or else the request time.
WITH q AS (
    SELECT request_id, requested_at, path,
        list_filter(string_split(coalesce(query, ''), '&'),
                    lambda x: url_decode(split_part(x, '=', 1)) = 'hours') AS hs,
        list_filter(string_split(coalesce(query, ''), '&'),
                    lambda x: url_decode(split_part(x, '=', 1)) = 'now') AS ns
    FROM api_requests
), v AS (
    SELECT request_id, requested_at, path,
        CASE WHEN len(hs) > 0 AND instr(hs[1], '=') > 0
             THEN url_decode(substr(hs[1], instr(hs[1], '=') + 1)) END AS hours_text,
        CASE WHEN len(ns) > 0 AND instr(ns[1], '=') > 0
             THEN url_decode(substr(ns[1], instr(ns[1], '=') + 1)) END AS now_text
    FROM q
), p AS (
    SELECT request_id, requested_at, path, now_text,
        CASE WHEN regexp_full_match(hours_text, '[+-]?\d+') THEN try_cast(hours_text AS INTEGER) END
            AS hours_given,
        CASE WHEN regexp_full_match(now_text,
                '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(CASE WHEN regexp_matches(now_text, '(Z|[+-]\d{2}:\d{2})$')
                                THEN now_text ELSE now_text || 'Z' END AS TIMESTAMPTZ)
        END AS now_ts
    FROM v
), w AS (
    SELECT request_id,
        CASE WHEN path = '/api/active-users' THEN hours_given ELSE 6 END AS hours,
        CASE WHEN path = '/api/active-users' THEN coalesce(now_ts, requested_at) ELSE requested_at END
            AS ref
    FROM p
    WHERE path IN ('/api/pages-by-hour', '/api/bot-pages-by-domain', '/api/top-users')
       OR (path = '/api/active-users' AND hours_given IS NOT NULL
           AND (now_text IS NULL OR now_ts IS NOT NULL))
)
SELECT request_id, hours,
       make_timestamp((epoch_us(ref) // 3600000000) * 3600000000) - INTERVAL 1 HOUR
           - to_hours(hours) AS window_start,
       make_timestamp((epoch_us(ref) // 3600000000) * 3600000000) - INTERVAL 1 HOUR AS window_end
FROM w
