SELECT poll_id, position::INT AS position, entity_id, polled_at,
    coalesce(entry ->> 'id', '') AS ride_id,
    coalesce(entry ->> 'name', '') AS ride_name,
    coalesce(entry ->> 'status', '') AS status,
    CASE WHEN json_type(entry, '$.queue.STANDBY.waitTime') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(entry ->> '$.queue.STANDBY.waitTime' AS INT) END AS wait_time
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS position
    FROM (
        SELECT DISTINCT poll_id, entity_id, polled_at,
            CASE WHEN json_valid(payload) THEN json_extract(payload, '$.liveData[*]') END AS entries
        FROM live_polls
    )
)
WHERE (entry ->> 'entityType') = 'ATTRACTION'
