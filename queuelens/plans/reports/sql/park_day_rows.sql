-- The measurements within each park-day's opening hours.
SELECT s.park_id, s.schedule_date AS report_date, r.ride_id, r.ride_name, r.tier, w.status,
    w.wait_time, hour(timezone('UTC', w.ts))::INT AS utc_hour,
    CASE WHEN w.status = 'OPERATING' THEN w.wait_time END AS operating_wait
FROM park_schedules s
JOIN rides r ON r.park_id = s.park_id
JOIN wait_times w ON w.ride_id = r.ride_id AND w.ts BETWEEN s.opening_time AND s.closing_time
