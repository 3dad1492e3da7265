-- uses: recent_waits
SELECT panel, label, clock_hour,
    avg(wait_time) FILTER (day_name = 'Monday') AS monday,
    avg(wait_time) FILTER (day_name = 'Tuesday') AS tuesday,
    avg(wait_time) FILTER (day_name = 'Wednesday') AS wednesday,
    avg(wait_time) FILTER (day_name = 'Thursday') AS thursday,
    avg(wait_time) FILTER (day_name = 'Friday') AS friday,
    avg(wait_time) FILTER (day_name = 'Saturday') AS saturday,
    avg(wait_time) FILTER (day_name = 'Sunday') AS sunday
FROM (
    SELECT *, unnest(['continent', 'tier']) AS panel,
        unnest([continent, sheet_tier::VARCHAR]) AS label
    FROM recent_waits
)
WHERE wait_time <= 180 AND label IS NOT NULL
GROUP BY ALL
