-- uses: recent_waits, recent_readings
SELECT (SELECT count(*) FROM recent_waits WHERE wait_time > 300) AS over_300, count(*) AS n_rows,
    count(*) - (SELECT count(*) FROM recent_readings) AS duplicates,
    count(*) FILTER (wait_time < 0) AS negative_waits,
    count(*) FILTER (status IS NULL) AS null_status,
    count(*) FILTER (evento IS NULL) AS null_events,
    count(*) FILTER (evento = '') AS empty_events,
    count(*) FILTER (weekday <> day_name) AS weekday_mismatches,
    count(*) FILTER (local_hour IS NULL) AS no_local_hour
FROM recent_waits
WHERE wait_time <= 300
