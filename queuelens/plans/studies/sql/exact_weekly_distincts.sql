-- The true values of the weekly estimates.
-- uses: joined_waits
SELECT date_trunc('week', utc_date)::DATE AS week_start, count(*) AS n_rows,
    count(DISTINCT park_id) AS parks, count(DISTINCT ride_id) AS rides,
    count(DISTINCT (ride_id, ts)) AS readings
FROM joined_waits
GROUP BY ALL
