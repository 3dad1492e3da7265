-- uses: recent_waits
SELECT park_name, local_hour, status, count(*) AS n_rows, count(DISTINCT ride_name) AS n_rides,
    (sum(n_rows) OVER (PARTITION BY park_name, status))::BIGINT AS status_rows,
    100 * n_rows / sum(n_rows) OVER (PARTITION BY park_name, local_hour) AS hour_share_pct
FROM recent_waits
WHERE status IS NOT NULL AND local_hour IS NOT NULL
GROUP BY park_name, local_hour, status
