-- uses: split_features, baseline_table
SELECT split, count(*) AS n_rows, count(*) - count(mean_wait) AS fallback_rows,
    avg(miss) AS mae, 100 * avg((miss <= 10)::INT) AS within_10_pct
FROM (
    SELECT split, mean_wait,
        abs(wait_time - coalesce(mean_wait, (SELECT max(global_mean) FROM baseline_table))) AS miss
    FROM split_features LEFT JOIN baseline_table USING (ride_id, hour, dayofweek)
)
WHERE split <> 'train' AND miss IS NOT NULL
GROUP BY split
