-- uses: recent_waits
SELECT brand, count(*) AS n_rows, q1, median(wait_time) AS median_wait, q3,
    min(wait_time) FILTER (fenced) AS whisker_low, max(wait_time) FILTER (fenced) AS whisker_high,
    count(*) FILTER (NOT fenced) AS outliers
FROM (
    SELECT brand, wait_time,
        quantile_cont(wait_time, 0.25) OVER box AS q1,
        quantile_cont(wait_time, 0.75) OVER box AS q3,
        wait_time BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS fenced
    FROM recent_waits
    WHERE wait_time <= 180
    WINDOW box AS (PARTITION BY brand)
)
GROUP BY ALL
