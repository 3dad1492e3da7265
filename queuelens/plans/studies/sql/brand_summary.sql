-- uses: recent_waits
SELECT scope, brand, count(*) AS n_rows, avg(wait_time) AS mean_wait,
    median(wait_time) AS median_wait, max(wait_time) AS max_wait,
    avg(wait_time) FILTER (day_name = 'Monday') AS monday,
    avg(wait_time) FILTER (day_name = 'Tuesday') AS tuesday,
    avg(wait_time) FILTER (day_name = 'Wednesday') AS wednesday,
    avg(wait_time) FILTER (day_name = 'Thursday') AS thursday,
    avg(wait_time) FILTER (day_name = 'Friday') AS friday,
    avg(wait_time) FILTER (day_name = 'Saturday') AS saturday,
    avg(wait_time) FILTER (day_name = 'Sunday') AS sunday
FROM (SELECT *, unnest(['all', 'tier_1']) AS scope FROM recent_waits)
WHERE wait_time <= 180 AND (scope = 'all' OR sheet_tier = 1)
GROUP BY ALL
