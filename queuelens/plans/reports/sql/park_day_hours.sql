-- uses: park_day_rows
SELECT park_id, report_date, utc_hour,
    round(10 * sum(operating_wait) / count(operating_wait)) / 10 AS avg_wait,
    count(DISTINCT ride_id) AS total_rides,
    count(DISTINCT ride_id) FILTER (status = 'OPERATING') AS operating_rides
FROM park_day_rows
GROUP BY ALL
