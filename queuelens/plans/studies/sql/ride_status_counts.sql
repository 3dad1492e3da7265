-- uses: usual_hours_waits
SELECT park_name, ride_name, status, count(*) AS n_rows,
    100 * n_rows / sum(n_rows) OVER (PARTITION BY park_name, ride_name) AS share_pct
FROM usual_hours_waits
WHERE status IS NOT NULL
GROUP BY park_name, ride_name, status
