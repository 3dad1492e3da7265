-- uses: tiered_waits
SELECT *
FROM (
    SELECT tier, count(*) AS n_rows, avg(wait_time) AS mean_wait, median(wait_time) AS median_wait,
        quantile_cont(wait_time, 0.75) AS p75, quantile_cont(wait_time, 0.95) AS p95
    FROM tiered_waits
    GROUP BY tier
) JOIN (
    SELECT tier, local_hour AS peak_hour, median(wait_time) AS peak_hour_median
    FROM tiered_waits
    GROUP BY tier, local_hour
    QUALIFY row_number() OVER (PARTITION BY tier ORDER BY peak_hour_median DESC, local_hour) = 1
) USING (tier) JOIN (
    SELECT tier, day_name AS peak_weekday, median(wait_time) AS peak_weekday_median
    FROM tiered_waits
    GROUP BY tier, day_name, day_no
    QUALIFY row_number() OVER (PARTITION BY tier ORDER BY peak_weekday_median DESC, day_no) = 1
) USING (tier)
