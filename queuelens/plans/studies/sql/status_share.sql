-- uses: recent_waits
SELECT status, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM recent_waits
WHERE status IS NOT NULL
GROUP BY status
