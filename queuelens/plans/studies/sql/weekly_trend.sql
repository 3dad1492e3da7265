-- uses: recent_waits
SELECT scope, region AS continent, date_trunc('week', utc_date)::DATE AS week_start,
    count(*) AS n_rows, count(DISTINCT park_id) AS active_parks, avg(wait_time) AS mean_wait,
    median(wait_time) AS median_wait
FROM (
    SELECT *, unnest(['world', 'continent']) AS scope, unnest(['', continent]) AS region
    FROM recent_waits
)
WHERE wait_time <= 180 AND region IS NOT NULL
GROUP BY ALL
