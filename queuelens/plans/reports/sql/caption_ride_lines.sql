-- The part of the daily captions whose wording is fixed.
-- uses: daily_report, daily_top_rides
SELECT park_id, report_date, unnest(['es', 'en']) AS lang, coalesce(lines, '') AS ride_lines
FROM daily_report
LEFT JOIN (
    SELECT park_id, report_date,
        string_agg(left(ride_name, 32) || ' — ' || round_even(avg_wait, 0)::INT || ' min', chr(10)
            ORDER BY tier, place) AS lines
    FROM daily_top_rides
    GROUP BY ALL
) USING (park_id, report_date)
