-- uses: recent_waits
SELECT 'flag' AS kind, if(evento <> '', 'with_event', 'without_event') AS label,
    NULL::INT AS place, count(*) AS n_rows, avg(wait_time) AS mean_wait,
    median(wait_time) AS median_wait
FROM recent_waits
WHERE wait_time <= 180
GROUP BY label
UNION ALL
SELECT 'event', evento, (row_number() OVER (ORDER BY avg(wait_time) DESC, evento))::INT AS place,
    count(*), avg(wait_time), median(wait_time)
FROM recent_waits
WHERE wait_time <= 180 AND evento <> ''
GROUP BY evento
HAVING count(*) > 100
QUALIFY place <= 15
