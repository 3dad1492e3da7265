-- uses: joined_waits
SELECT CASE grouping(w.park_name, w.ride_id) WHEN 0 THEN 'ride' WHEN 1 THEN 'park' ELSE 'all' END
        AS scope,
    coalesce(w.park_name, '') AS park_name, coalesce(w.ride_id, '') AS ride_id, count(*) AS n_rows,
    quantile_disc(wait_time, 0.5) AS p50, quantile_disc(wait_time, 0.75) AS p75,
    quantile_disc(wait_time, 0.95) AS p95, quantile_disc(wait_time, 0.99) AS p99
FROM joined_waits w
WHERE status = 'OPERATING' AND wait_time <= 300
GROUP BY ROLLUP (w.park_name, w.ride_id)
HAVING count(*) > 0
