-- uses: park_day_stats, park_day_hours, star_rides
SELECT park_id, report_date, park_name,
    replace(replace(replace(replace(park_name, ' ', '_'), '''', ''), 'é', 'e'), 'ñ', 'n') AS slug,
    coalesce(star_ride, '—') AS star_ride,
    peak_hour, peak_wait, best_hour, best_wait, pct_operating
FROM (
    SELECT park_id, report_date,
        first(utc_hour ORDER BY avg_wait DESC, utc_hour) FILTER (avg_wait IS NOT NULL) AS peak_hour,
        round_even(max(avg_wait), 0)::INT AS peak_wait,
        first(utc_hour ORDER BY avg_wait, utc_hour) FILTER (avg_wait IS NOT NULL) AS best_hour,
        round_even(min(avg_wait), 0)::INT AS best_wait,
        round_even(100 * max(operating_rides) / max(total_rides), 0)::INT AS pct_operating
    FROM park_day_hours
    GROUP BY ALL
)
JOIN park_day_stats USING (park_id, report_date)
JOIN parks USING (park_id)
LEFT JOIN star_rides USING (park_id, report_date)
WHERE enough_data
