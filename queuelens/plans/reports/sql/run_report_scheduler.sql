-- uses: pending_reports
SELECT * FROM report_queue ANTI JOIN pending_reports USING (report_id)
UNION ALL
SELECT report_id, park_id, report_date, closing_time,
    CASE WHEN seen > 0 AND total >= 6 * seen THEN 'done' ELSE 'skipped' END AS outcome,
    TIMESTAMPTZ '2026-04-01 00:00:00+00',
    TIMESTAMPTZ '2026-04-01 00:00:00+00',
    CASE WHEN outcome = 'skipped' THEN format(
        'Datos insuficientes: {} mediciones para {} atracciones (mínimo {})', total, seen, 6 * seen
    ) END
FROM (
    SELECT q.report_id, q.park_id, q.report_date, q.closing_time,
        count(w.ride_id) AS total, count(DISTINCT w.ride_id) AS seen
    FROM pending_reports q
    LEFT JOIN park_schedules s ON s.park_id = q.park_id AND s.schedule_date = q.report_date
    LEFT JOIN rides r ON r.park_id = q.park_id
    LEFT JOIN wait_times w
        ON w.ride_id = r.ride_id AND w.ts BETWEEN s.opening_time AND q.closing_time
    GROUP BY ALL
)
