-- uses: recent_waits
SELECT ranking,
    (row_number() OVER (PARTITION BY ranking ORDER BY mean_wait DESC, park_name, ride_name))::INT
        AS place,
    park_name, ride_name, n_rows, mean_wait
FROM (
    SELECT park_name, ride_name, sheet_tier, count(*) AS n_rows, avg(wait_time) AS mean_wait,
        unnest(['all', 'tier_1']) AS ranking
    FROM recent_waits
    WHERE wait_time <= 180
    GROUP BY park_name, ride_name, sheet_tier
)
WHERE if(ranking = 'all', n_rows > 500, sheet_tier = 1 AND n_rows > 200)
QUALIFY place <= 20
