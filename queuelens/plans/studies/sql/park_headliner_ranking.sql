-- uses: tiered_waits
SELECT park_name,
    (row_number() OVER (PARTITION BY park_name ORDER BY median(wait_time) DESC, ride_name))::INT
        AS place,
    ride_name, count(*) AS n_rows, median(wait_time) AS median_wait
FROM tiered_waits
WHERE tier = 1
GROUP BY park_name, ride_name
QUALIFY place <= 8
