-- The target is Wednesday, 2026-04-01 00:00 UTC.
-- uses: flagged_waits, park_encoding
SELECT park_id, ride_id, ts AS last_ts, 0 AS hour, 2 AS dayofweek, 4 AS month, 0 AS is_weekend,
    is_holiday, has_event, park_encoded, tier, wait_time AS lag_1,
    lag(wait_time, 3) OVER series AS lag_4,
    lag(wait_time, 95) OVER series AS lag_96,
    lag(wait_time, 671) OVER series AS lag_672,
    avg(wait_time) OVER (series ROWS 3 PRECEDING) AS roll_mean_4,
    avg(wait_time) OVER (series ROWS 95 PRECEDING) AS roll_mean_96,
    max(wait_time) OVER (series ROWS 3 PRECEDING) AS roll_max_4
FROM flagged_waits JOIN park_encoding USING (park_id)
WHERE tier IS NOT NULL
WINDOW series AS (PARTITION BY park_id, ride_id ORDER BY ts, measurement_id)
QUALIFY row_number() OVER series >= 100 AND lead(ts) OVER series IS NULL
