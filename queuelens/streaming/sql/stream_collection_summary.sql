-- uses: parse_live_polls
SELECT entity_id, name AS park_name, polls, coalesce(n_readings, 0) AS readings, last_reading_at,
    errors, coalesce(array_to_string(list_reverse(newest_first[1:3]), chr(10)), '') AS last_errors
FROM (
    SELECT entity_id, count(*) AS polls, count(error_msg) AS errors,
        list(left(error_msg, 100) ORDER BY polled_at DESC, poll_id DESC)
            FILTER (error_msg IS NOT NULL) AS newest_first
    FROM (SELECT DISTINCT * FROM live_polls)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT entity_id, count(*) AS n_readings, max(polled_at) AS last_reading_at
    FROM parse_live_polls
    GROUP BY ALL
) USING (entity_id)
LEFT JOIN park_config USING (entity_id)
