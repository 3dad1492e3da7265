-- uses: park_day_rows, star_rides
SELECT park_id, report_date, utc_hour, star_ride,
    round(10 * sum(operating_wait) / count(*)) / 10 AS avg_wait
FROM park_day_rows JOIN star_rides USING (park_id, report_date)
WHERE ride_name = star_ride AND operating_wait IS NOT NULL
GROUP BY ALL
