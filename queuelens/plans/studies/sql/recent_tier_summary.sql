-- uses: recent_waits
SELECT coalesce(sheet_tier, 0) AS tier, count(*) AS n_rows,
    100 * n_rows / sum(n_rows) OVER () AS share_pct,
    avg(wait_time) AS mean_wait, median(wait_time) AS median_wait
FROM recent_waits
WHERE wait_time <= 180
GROUP BY sheet_tier
