-- uses: recent_waits
SELECT (SELECT count(*) FROM wait_times) AS total_measurements, count(*) AS n_rows,
    count(DISTINCT park_name) AS n_parks, count(DISTINCT ride_name) AS n_rides,
    count(DISTINCT country) AS n_countries, count(DISTINCT continent) AS n_continents,
    min(utc_date) AS first_date, max(utc_date) AS last_date, count(DISTINCT utc_date) AS n_days,
    count(*) FILTER (wait_time <= 180) AS kept_rows,
    avg(wait_time) FILTER (wait_time <= 180) AS kept_mean
FROM recent_waits
