-- The measurements of the last 90 days that have a wait, with their clocks and their sheet tier.
-- uses: joined_waits, zoned_config, sheet_tiers
SELECT w.*, sheet_tier, hour(timezone(timezone, ts))::INT AS local_hour,
    hour(timezone(CASE w.continent
        WHEN 'North America' THEN 'America/New_York'
        WHEN 'Europe' THEN 'Europe/Paris'
        WHEN 'Asia' THEN 'Asia/Tokyo'
        WHEN 'Oceania' THEN 'Australia/Sydney'
        WHEN 'South America' THEN 'America/Mexico_City'
        ELSE 'UTC' END, ts))::INT AS clock_hour,
    CASE WHEN park_name ILIKE '%zelvara%' THEN 'Zelvara'
        WHEN park_name ILIKE '%quorvex%' THEN 'Quorvex'
        WHEN park_name ILIKE '%nine kites%' THEN 'Nine Kites'
        ELSE 'Other' END AS brand
FROM joined_waits w
LEFT JOIN zoned_config ON name = park_name
LEFT JOIN sheet_tiers ON sheet_park = trim(park_name, ' ') AND sheet_ride = trim(ride_name, ' ')
WHERE ts > TIMESTAMPTZ '2026-01-01 00:00:00+00' AND wait_time IS NOT NULL
