-- uses: recent_waits
WITH impacts AS (
    SELECT *, round_even(
        10 * (total * normal_rows - normal_total * n_rows) / (n_rows * normal_rows), 0
    )::BIGINT AS tenths
    FROM (
        SELECT park_name, evento, count(*) AS n_rows, sum(wait_time) AS total
        FROM recent_waits WHERE wait_time <= 180 AND evento <> '' GROUP BY ALL
    ) JOIN (
        SELECT park_name, count(*) AS normal_rows, sum(wait_time) AS normal_total
        FROM recent_waits WHERE wait_time <= 180 AND coalesce(evento, '') = '' GROUP BY ALL
    ) USING (park_name)
    WHERE n_rows > 100
)
SELECT park_name, evento,
    (row_number() OVER (ORDER BY tenths DESC, park_name, evento))::INT AS place,
    n_rows, total / n_rows AS event_mean, normal_total / normal_rows AS normal_mean,
    tenths / 10 AS impact_min,
    round_even(100 * tenths * normal_rows / nullif(normal_total, 0), 0) / 10 AS impact_pct
FROM impacts
