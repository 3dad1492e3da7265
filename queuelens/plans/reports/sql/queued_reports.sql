-- The queue after closed days were added, without the ids, which are free to choose.
SELECT park_id, report_date, closing_time, status, false AS inserted FROM report_queue
UNION ALL
SELECT s.park_id, s.schedule_date, s.closing_time, 'pending', true
FROM park_schedules s
SEMI JOIN parks p ON p.park_id = s.park_id
ANTI JOIN report_queue q ON q.park_id = s.park_id AND q.report_date = s.schedule_date
WHERE s.closing_time <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
