-- uses: park_day_rows
SELECT s.park_id, s.schedule_date AS report_date,
    count(ride_id) AS total_measurements,
    count(DISTINCT ride_id) AS num_rides,
    count(*) FILTER (status = 'OPERATING') AS operating_count,
    avg(operating_wait) AS avg_wait,
    max(wait_time) AS max_wait,
    num_rides > 0 AND total_measurements >= 6 * num_rides AS enough_data
FROM park_schedules s
LEFT JOIN park_day_rows d ON d.park_id = s.park_id AND d.report_date = s.schedule_date
GROUP BY s.park_id, s.schedule_date
