-- uses: recent_readings
SELECT park_name, country, continent, ride_name, ts, utc_date, utc_hour, local_hour,
    day_name AS weekday, status, wait_time,
    coalesce(nullif(trim(evento, ' '), ''), 'Sin evento') AS evento
FROM recent_readings
