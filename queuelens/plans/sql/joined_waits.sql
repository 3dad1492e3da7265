-- Every measurement with its ride, its park and the parts of its UTC time.
SELECT *,
    timezone('UTC', ts)::DATE AS utc_date,
    hour(timezone('UTC', ts))::INT AS utc_hour,
    dayname(timezone('UTC', ts)) AS day_name,
    (isodow(timezone('UTC', ts)) - 1)::INT AS day_no
FROM wait_times JOIN rides USING (ride_id) JOIN parks USING (park_id)
