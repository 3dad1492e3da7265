-- The waits of operating rides, flagged for events and holidays.
-- uses: joined_waits
SELECT *, (coalesce(evento, '') <> '')::INT AS has_event,
    (EXISTS (FROM holidays h WHERE h.country = w.country AND holiday_date = utc_date))::INT
        AS is_holiday
FROM joined_waits w
WHERE status = 'OPERATING' AND wait_time IS NOT NULL
