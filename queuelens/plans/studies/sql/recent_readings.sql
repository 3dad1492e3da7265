-- Recent measurements without outliers and repeats.
-- uses: recent_waits
SELECT DISTINCT ON (park_name, ride_name, ts, weekday, status, wait_time, evento) *
FROM recent_waits
WHERE wait_time <= 300
