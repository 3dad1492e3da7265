-- uses: park_day_stats
SELECT d.park_id, report_date, total_measurements, num_rides, avg_wait,
    CASE WHEN enough_data THEN 'done' ELSE 'skipped' END AS status
FROM park_day_stats d
JOIN park_schedules s ON s.park_id = d.park_id AND s.schedule_date = d.report_date
WHERE closing_time + INTERVAL 30 MINUTE <= (SELECT max(ts) FROM wait_times)
