-- uses: collect_wait_times, zoned_config
WITH summaries AS (
    SELECT DISTINCT date_trunc('hour', ts) + INTERVAL 1 HOUR AS summary_at FROM collect_wait_times
)
SELECT summary_at, park_id, park_name,
    count(*) FILTER (ts >= summary_at - INTERVAL 1 HOUR) AS hour_rows,
    count(*) AS stored_rows,
    max(ts) AS last_saved_at,
    strftime(timezone(timezone, max(ts)), '%H:%M') AS last_saved_local,
    count(*) OVER (PARTITION BY summary_at) AS active_parks,
    (SELECT count(*) FROM park_config) AS configured_parks,
    (sum(count(*)) OVER (PARTITION BY summary_at))::BIGINT AS total_rows
FROM summaries
    JOIN collect_wait_times ON ts < summary_at
    JOIN parks USING (park_id)
    JOIN zoned_config ON name = park_name
GROUP BY summary_at, park_id, park_name, timezone
