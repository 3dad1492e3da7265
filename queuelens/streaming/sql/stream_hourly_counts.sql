-- uses: joined_waits
SELECT park_id, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
    count(*) AS n_rows,
    count(*) FILTER (status = 'OPERATING') AS operating_rows,
    count(*) - count(wait_time) AS null_waits,
    max(ts) AS last_ts
FROM joined_waits
GROUP BY ALL
