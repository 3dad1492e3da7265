-- The star ride of each park-day that has one.
-- uses: daily_top_rides
SELECT park_id, report_date, first(ride_name ORDER BY tier, place) AS star_ride
FROM daily_top_rides
WHERE tier <= 2
GROUP BY ALL
