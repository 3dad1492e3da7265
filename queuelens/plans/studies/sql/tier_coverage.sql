-- uses: operating_waits
SELECT coalesce(w.tier, 0) AS tier, count(*) AS n_rows,
    count(DISTINCT (trim(park_name, ' '), trim(ride_name, ' '))) AS n_rides,
    100 * n_rows / sum(n_rows) OVER () AS share_pct
FROM operating_waits w
GROUP BY w.tier
