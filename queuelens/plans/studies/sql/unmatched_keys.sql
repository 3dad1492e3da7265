-- uses: joined_waits, zoned_config, sheet_tiers
WITH park_problems(problem, subject) AS (
    SELECT 'no_config', park_name FROM parks ANTI JOIN park_config ON name = park_name
    UNION SELECT 'no_timezone', park_name
        FROM parks JOIN park_config ON name = park_name ANTI JOIN zoned_config USING (name)
    UNION SELECT 'no_location', park_name FROM parks ANTI JOIN park_locations USING (park_name)
), ride_problems(problem, subject) AS (
    SELECT 'unknown_ride', ride_id
        FROM wait_times ANTI JOIN rides USING (ride_id) WHERE ride_id IS NOT NULL
    UNION SELECT 'shared_ride', ride_id FROM rides GROUP BY ALL HAVING count(DISTINCT park_id) > 1
    UNION SELECT 'unknown_park', ride_id FROM rides ANTI JOIN parks USING (park_id)
    UNION SELECT 'no_tier', ride_id FROM rides WHERE tier IS NULL
    UNION SELECT 'not_in_sheet', ride_id
        FROM rides JOIN parks USING (park_id)
        ANTI JOIN sheet_tiers
            ON sheet_park = trim(park_name, ' ') AND sheet_ride = trim(ride_name, ' ')
)
SELECT *, (SELECT count(DISTINCT measurement_id) FROM joined_waits WHERE park_name = subject)
    AS measurements
FROM park_problems
UNION ALL
SELECT *, (SELECT count(*) FROM wait_times WHERE ride_id = subject) FROM ride_problems
