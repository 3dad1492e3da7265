-- The collected waits that get a prediction, with some of the features behind it.
-- uses: collect_wait_times
WITH waits AS (
    SELECT *, false AS collected FROM wait_times
    UNION ALL BY NAME
    SELECT * EXCLUDE (park_id), true AS collected FROM collect_wait_times
)
SELECT poll_id, position, park_id, ride_id, ts, wait_time,
    lag(wait_time, 1) OVER series AS lag_1,
    lag(wait_time, 672) OVER series AS lag_672,
    avg(wait_time) OVER (series ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING) AS roll_mean_96
FROM waits JOIN rides USING (ride_id) JOIN parks USING (park_id)
WHERE status = 'OPERATING' AND wait_time IS NOT NULL AND tier IS NOT NULL
WINDOW series AS (
    PARTITION BY park_id, ride_id ORDER BY ts, collected, measurement_id, poll_id, position
)
QUALIFY row_number() OVER series > 100 AND collected
