-- uses: tiered_waits, park_headliner_ranking
SELECT park_name, ride_name, local_hour, place, count(*) AS n_rows,
    median(wait_time) AS median_wait
FROM tiered_waits JOIN park_headliner_ranking USING (park_name, ride_name)
WHERE place <= 5
GROUP BY ALL
