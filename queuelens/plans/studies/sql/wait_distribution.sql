-- uses: recent_waits
SELECT population, count(*) AS n_rows,
    100 * count(*) / (SELECT count(*) FROM recent_waits) AS share_pct,
    avg(wait_time) AS mean_wait, stddev_samp(wait_time) AS std_wait, min(wait_time) AS min_wait,
    quantile_cont(wait_time, 0.25) AS p25, quantile_cont(wait_time, 0.5) AS p50,
    quantile_cont(wait_time, 0.75) AS p75, quantile_cont(wait_time, 0.9) AS p90,
    quantile_cont(wait_time, 0.95) AS p95, quantile_cont(wait_time, 0.99) AS p99,
    max(wait_time) AS max_wait,
    CASE WHEN n_rows >= 3 THEN if(min_wait = max_wait, 0, skewness(wait_time)) END AS skewness,
    CASE WHEN n_rows >= 4 THEN if(min_wait = max_wait, 0, kurtosis(wait_time)) END AS kurtosis
FROM (
    SELECT wait_time, unnest(['all', if(wait_time <= 300, 'kept', 'outliers')]) AS population
    FROM recent_waits
)
GROUP BY population
