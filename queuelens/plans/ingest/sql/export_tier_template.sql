-- uses: recent_waits
SELECT park_name, ride_name,
    round_even(10 * sum(wait_time) / count(*), 0) / 10 AS avg_wait_min,
    count(*) AS mediciones,
    NULL::INT AS tier,
    (row_number() OVER (PARTITION BY park_name ORDER BY avg_wait_min DESC, ride_name))::INT AS place
FROM recent_waits
WHERE wait_time <= 180
GROUP BY park_name, ride_name
HAVING count(*) > 100
