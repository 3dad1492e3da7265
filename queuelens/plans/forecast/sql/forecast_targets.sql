-- The rides and hours that the forecast of 2026-04-01 covers.
-- uses: prediction_outcomes
SELECT park_id, ride_id, full_hour AS target_ts, last_wait
FROM prediction_outcomes
JOIN (
    SELECT *, unnest(generate_series(
        to_timestamp(floor(epoch(opening_time) / 3600) * 3600), closing_time, INTERVAL 1 HOUR
    )) AS full_hour
    FROM park_schedules
    WHERE schedule_date = DATE '2026-04-01'
) USING (park_id)
WHERE outcome = 'ok' AND opening_time <= full_hour AND full_hour < closing_time
