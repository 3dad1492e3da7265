-- uses: tiered_waits
SELECT coalesce(w.tier, 0) AS tier, local_hour,
    median(wait_time) FILTER (day_name = 'Monday') AS monday,
    median(wait_time) FILTER (day_name = 'Tuesday') AS tuesday,
    median(wait_time) FILTER (day_name = 'Wednesday') AS wednesday,
    median(wait_time) FILTER (day_name = 'Thursday') AS thursday,
    median(wait_time) FILTER (day_name = 'Friday') AS friday,
    median(wait_time) FILTER (day_name = 'Saturday') AS saturday,
    median(wait_time) FILTER (day_name = 'Sunday') AS sunday,
    (SELECT quantile_cont(wait_time, 0.95) FROM tiered_waits) AS scale_max
FROM tiered_waits w
GROUP BY local_hour, ROLLUP (w.tier)
