-- uses: parse_live_polls
SELECT entity_id,
    CASE WHEN payload IS NULL THEN 'failed'
        WHEN NOT json_valid(payload) THEN 'unreadable'
        WHEN json_type(payload, '$.liveData') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
        WHEN has_readings THEN 'ok'
        ELSE 'no_attractions' END AS outcome,
    count(DISTINCT poll_id) AS polls,
    max(polled_at) AS last_polled_at
FROM (SELECT *, poll_id IN (SELECT poll_id FROM parse_live_polls) AS has_readings FROM live_polls)
GROUP BY ALL
