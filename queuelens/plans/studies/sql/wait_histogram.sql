-- uses: recent_waits
WITH waits AS (SELECT wait_time FROM recent_waits WHERE wait_time <= 300),
bins AS (
    SELECT *, unnest(range(60))::INT AS bin_no
    FROM (
        SELECT if(min(wait_time) = max(wait_time), 0.5, 0) AS margin,
            min(wait_time) - margin AS low, max(wait_time) + margin - low AS span,
            avg(wait_time) AS mean_wait, median(wait_time) AS median_wait,
            quantile_cont(wait_time, 0.95) AS p95
        FROM waits
        HAVING count(*) > 0
    )
)
SELECT bin_no, low + span * bin_no / 60 AS bin_low, low + span * (bin_no + 1) / 60 AS bin_high,
    (
        SELECT count(*) FROM waits
        WHERE span * bin_no <= 60 * (wait_time - low)
            AND (60 * (wait_time - low) < span * (bin_no + 1) OR bin_no = 59)
    ) AS n_rows,
    mean_wait, median_wait, p95
FROM bins
