-- All plausible readings of parks with a clock, each once, with sheet tier and event flags.
-- uses: joined_waits, zoned_config, sheet_tiers, event_calendar
SELECT w.*, operator, sheet_tier AS tier, hour(timezone(timezone, ts))::INT AS local_hour,
    e.evento AS event_name,
    coalesce(trim(w.evento, ' '), '') <> '' AS recorded,
    recorded OR event_name IS NOT NULL AS is_event
FROM (
    SELECT DISTINCT park_name, ride_name, ts, status, wait_time, evento, utc_date, day_name, day_no
    FROM joined_waits
    WHERE wait_time <= 300
) w
JOIN zoned_config ON name = w.park_name
LEFT JOIN sheet_tiers ON sheet_park = trim(w.park_name, ' ') AND sheet_ride = trim(ride_name, ' ')
LEFT JOIN event_calendar e ON e.park_name = w.park_name AND event_date = utc_date
