-- uses: flagged_waits
SELECT park_id, ride_id,
    (row_number() OVER (PARTITION BY park_id, ride_id ORDER BY ts DESC, measurement_id DESC))::INT
        AS recency,
    measurement_id, ts, wait_time, has_event, is_holiday
FROM flagged_waits
QUALIFY recency <= 800
