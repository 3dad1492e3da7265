SELECT report_id, park_id, park_name, report_date, closing_time,
    row_number() OVER (ORDER BY closing_time, report_id) AS place
FROM report_queue JOIN parks USING (park_id)
WHERE status = 'pending'
    AND closing_time + INTERVAL 30 MINUTE <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
