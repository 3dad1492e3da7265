-- Which rides can be predicted; the predictions themselves are beyond SQL.
-- uses: recent_history
SELECT park_id, ride_id, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS target_ts,
    count(recency) AS history_rows, arg_min(wait_time, recency) AS last_wait,
    CASE WHEN history_rows < 100 THEN 'insufficient' WHEN tier IS NULL THEN 'no_tier'
        ELSE 'ok' END AS outcome
FROM rides JOIN parks USING (park_id) LEFT JOIN recent_history USING (park_id, ride_id)
GROUP BY park_id, ride_id, tier
