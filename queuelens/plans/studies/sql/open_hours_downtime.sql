-- uses: usual_hours_waits
WITH downtime AS (
    SELECT park_name, ride_name, count(status) AS total,
        count(*) FILTER (status IN ('DOWN', 'CLOSED')) AS incidents,
        round_even(1000 * incidents / total, 0) / 10 AS downtime_pct
    FROM usual_hours_waits
    WHERE NOT regexp_matches(lower(ride_name), 'selfie|spot|photo|maze|canoe|village')
    GROUP BY park_name, ride_name
    HAVING total > 200 AND incidents > 0
)
SELECT ranking,
    (row_number() OVER (PARTITION BY ranking ORDER BY downtime_pct DESC, park_name, ride_name))::INT
        AS place,
    park_name, ride_name, total, incidents, downtime_pct
FROM (SELECT *, unnest(['all', 'operational']) AS ranking FROM downtime)
WHERE ranking = 'all' OR downtime_pct < 95
QUALIFY place <= 15
