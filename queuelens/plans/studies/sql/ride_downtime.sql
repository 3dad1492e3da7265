-- uses: recent_waits
WITH ranked AS (
    SELECT park_name, ride_name, count(status) AS total,
        count(*) FILTER (status IN ('DOWN', 'CLOSED')) AS incidents,
        round_even(1000 * incidents / total, 0) / 10 AS downtime_pct,
        (row_number() OVER (ORDER BY downtime_pct DESC, park_name, ride_name))::INT AS place
    FROM recent_waits
    GROUP BY park_name, ride_name
    HAVING total > 500 AND incidents > 0
    QUALIFY place <= 20
)
SELECT place, park_name, ride_name, total, incidents, downtime_pct, real_place
FROM ranked
LEFT JOIN (
    SELECT place, (row_number() OVER (ORDER BY place))::INT AS real_place
    FROM ranked
    WHERE NOT regexp_matches(lower(ride_name), 'selfie|spot|photo|maze|canoe|village|land -')
    QUALIFY real_place <= 15
) USING (place)
