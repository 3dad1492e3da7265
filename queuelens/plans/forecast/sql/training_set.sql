-- uses: flagged_waits
SELECT measurement_id, park_id, ride_id, park_name, country, ride_name, tier, ts, wait_time,
    has_event, is_holiday
FROM flagged_waits
WHERE wait_time BETWEEN 1 AND 120
