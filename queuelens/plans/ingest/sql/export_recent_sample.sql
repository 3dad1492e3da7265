-- uses: joined_waits
SELECT measurement_id, park_id,
    row_number() OVER (PARTITION BY park_id ORDER BY ts DESC, measurement_id DESC) AS recency,
    park_name, ride_name, ts, status, wait_time, evento
FROM joined_waits
ORDER BY recency, park_id
LIMIT 100000
