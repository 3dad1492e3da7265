-- uses: recent_waits
SELECT country, (row_number() OVER (ORDER BY avg(wait_time) DESC, country))::INT AS place,
    count(*) AS n_rows, avg(wait_time) AS mean_wait, median(wait_time) AS median_wait,
    (SELECT avg(wait_time) FROM recent_waits WHERE wait_time <= 180) AS global_mean
FROM recent_waits
WHERE wait_time <= 180 AND country IS NOT NULL
GROUP BY country
HAVING count(*) > 1000
