-- uses: zoned_config, event_calendar
SELECT poll_id, name AS park_name, local_date,
    CASE WHEN name IS NULL THEN 'unconfigured'
        WHEN s.park_id IS NULL THEN 'no_schedule'
        WHEN polled_at < opening_time THEN 'before_opening'
        WHEN polled_at >= closing_time THEN 'after_closing'
        ELSE 'open' END AS verdict,
    CASE WHEN name IS NOT NULL THEN coalesce(e.evento, '') END AS evento
FROM (
    SELECT DISTINCT poll_id, polled_at, name, timezone(timezone, polled_at)::DATE AS local_date
    FROM live_polls LEFT JOIN zoned_config USING (entity_id)
)
LEFT JOIN parks p ON p.park_name = name
LEFT JOIN park_schedules s ON s.park_id = p.park_id AND s.schedule_date = local_date
LEFT JOIN event_calendar e ON e.park_name = name AND e.event_date = local_date
