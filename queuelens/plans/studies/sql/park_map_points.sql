-- uses: recent_waits
SELECT park_name, country, continent, lat, lon, avg(wait_time) AS mean_wait,
    greatest(avg(wait_time) / 5, 5) AS radius
FROM recent_waits JOIN park_locations USING (park_name)
WHERE wait_time <= 180 AND country IS NOT NULL AND continent IS NOT NULL
GROUP BY ALL
