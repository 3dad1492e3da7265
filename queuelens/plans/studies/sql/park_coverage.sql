-- uses: recent_readings
SELECT park_name, (row_number() OVER (ORDER BY count(*) DESC, park_name))::INT AS place,
    count(*) AS n_rows, count(DISTINCT utc_date) AS n_days, n_days < 50 AS sparse,
    avg(wait_time) AS mean_wait, median(wait_time) AS median_wait, max(wait_time) AS max_wait
FROM recent_readings
GROUP BY park_name
