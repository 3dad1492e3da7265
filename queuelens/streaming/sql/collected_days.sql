-- What collecting and queueing makes of each scheduled day, given the parks and schedules.
-- uses: collect_wait_times
WITH days AS (
    SELECT c.park_id, timezone(timezone, ts)::DATE AS schedule_date,
        count(DISTINCT poll_id) AS kept_polls, count(*) AS n_rows,
        count(DISTINCT c.ride_id) FILTER (c.ride_id <> '' AND r.ride_id IS NULL) AS new_rides,
        sum(wait_time)::BIGINT AS wait_sum
    FROM collect_wait_times c
        JOIN parks p ON p.park_id = c.park_id
        JOIN park_config ON name = park_name
        LEFT JOIN rides r ON r.park_id = c.park_id AND r.ride_id = c.ride_id
    GROUP BY ALL
)
SELECT park_name, schedule_date, opening_time, s.closing_time,
    coalesce(kept_polls, 0) AS kept_polls, coalesce(n_rows, 0) AS n_rows,
    coalesce(new_rides, 0) AS new_rides, wait_sum,
    coalesce(
        status, CASE WHEN s.closing_time <= (SELECT max(polled_at) FROM live_polls) THEN 'pending' END
    ) AS report_status
FROM park_schedules s
    JOIN parks USING (park_id)
    LEFT JOIN days USING (park_id, schedule_date)
    LEFT JOIN report_queue q ON q.park_id = s.park_id AND report_date = schedule_date
