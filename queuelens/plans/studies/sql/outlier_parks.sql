-- uses: recent_waits
SELECT park_name, (row_number() OVER (ORDER BY count(*) DESC, park_name))::INT AS place,
    count(*) AS outliers, max(wait_time) AS max_wait,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM recent_waits
WHERE wait_time > 300
GROUP BY park_name
QUALIFY place <= 10
