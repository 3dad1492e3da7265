-- uses: tiered_waits
SELECT park_name, tier, local_hour, count(*) AS n_rows,
    median(wait_time) FILTER (day_name = 'Monday') AS monday,
    median(wait_time) FILTER (day_name = 'Tuesday') AS tuesday,
    median(wait_time) FILTER (day_name = 'Wednesday') AS wednesday,
    median(wait_time) FILTER (day_name = 'Thursday') AS thursday,
    median(wait_time) FILTER (day_name = 'Friday') AS friday,
    median(wait_time) FILTER (day_name = 'Saturday') AS saturday,
    median(wait_time) FILTER (day_name = 'Sunday') AS sunday,
    median(wait_time) AS all_days
FROM tiered_waits
GROUP BY ALL
