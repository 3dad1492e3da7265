-- uses: parse_live_polls, stream_open_hours_gate
WITH RECURSIVE polls AS (
    SELECT DISTINCT poll_id, park_id, local_date, polled_at, evento
    FROM stream_open_hours_gate JOIN parse_live_polls USING (poll_id) JOIN parks USING (park_name)
    WHERE verdict = 'open'
), kept AS (
    SELECT *
    FROM polls
    QUALIFY row_number() OVER (PARTITION BY park_id, local_date ORDER BY polled_at, poll_id) = 1
    UNION ALL
    SELECT p.*
    FROM kept k JOIN polls p USING (park_id, local_date)
    WHERE p.polled_at >= k.polled_at + INTERVAL 900 SECOND
    QUALIFY row_number() OVER (PARTITION BY k.poll_id ORDER BY p.polled_at, p.poll_id) = 1
)
SELECT poll_id, position, park_id, ride_id, kept.polled_at AS ts, dayname(local_date) AS weekday,
    status, wait_time, evento
FROM kept JOIN parse_live_polls USING (poll_id)
