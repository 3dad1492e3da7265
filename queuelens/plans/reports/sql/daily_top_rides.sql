-- uses: park_day_rows
SELECT park_id, report_date, tier, (row_number() OVER ranking)::INT AS place, ride_name, avg_wait,
    CASE WHEN first(avg_wait) OVER ranking > 0 THEN avg_wait / first(avg_wait) OVER ranking
        ELSE 0 END AS bar_share
FROM (
    SELECT park_id, report_date, tier, ride_name,
        round(10 * sum(operating_wait) / count(operating_wait)) / 10 AS avg_wait
    FROM park_day_rows
    WHERE tier IN (1, 2, 3)
    GROUP BY ALL
    HAVING count(operating_wait) >= 3
)
WINDOW ranking AS (PARTITION BY park_id, report_date, tier ORDER BY avg_wait DESC, ride_name)
QUALIFY place <= 3
