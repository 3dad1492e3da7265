-- uses: joined_waits, zoned_config, event_calendar
SELECT measurement_id, park_id, local_date, coalesce(e.evento, '') AS evento,
    trim(coalesce(e.evento, ''), ' ') <> trim(coalesce(w.evento, ''), ' ') AS changed
FROM (
    SELECT measurement_id, park_id, park_name, evento, timezone(timezone, ts)::DATE AS local_date
    FROM joined_waits JOIN zoned_config ON name = park_name
) w
LEFT JOIN event_calendar e ON e.park_name = w.park_name AND event_date = local_date
