-- uses: operating_waits
SELECT (row_number() OVER (ORDER BY n_rows DESC, park_name, ride_name))::INT AS place, *
FROM (
    SELECT trim(park_name, ' ') AS park_name, trim(ride_name, ' ') AS ride_name, count(*) AS n_rows
    FROM operating_waits
    WHERE tier IS NULL
    GROUP BY ALL
)
QUALIFY place <= 20
