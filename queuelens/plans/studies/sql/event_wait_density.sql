-- uses: operating_waits
WITH waits AS (SELECT unnest([0, tier]) AS tier, is_event, wait_time FROM operating_waits),
ranges AS (
    SELECT tier, is_event, stddev_samp(wait_time) * pow(count(*), -0.2) AS bandwidth,
        min(wait_time) - 2 * bandwidth AS low, max(wait_time) + 2 * bandwidth AS high
    FROM waits
    GROUP BY tier, is_event
    HAVING count(DISTINCT wait_time) > 1
), points AS (
    SELECT *, low + (high - low) * point_no / 99 AS wait_point
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM ranges)
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (
    SELECT tier, is_event, point_no, bandwidth, wait_point,
        avg(exp(-pow((wait_point - wait_time) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi()))
            AS density
    FROM points JOIN waits USING (tier, is_event)
    GROUP BY ALL
)
