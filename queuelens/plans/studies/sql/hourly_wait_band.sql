-- uses: tiered_waits
SELECT coalesce(w.tier, 0) AS tier, local_hour, count(*) AS n_rows,
    quantile_cont(wait_time, 0.25) AS p25, median(wait_time) AS median_wait,
    quantile_cont(wait_time, 0.75) AS p75
FROM tiered_waits w
GROUP BY local_hour, ROLLUP (w.tier)
