-- uses: sheet_tiers
SELECT problem, park_name, ride_name, tier, count(*) AS n_rows
FROM (
    SELECT s.*,
        CASE WHEN s.park_name IS NULL OR s.ride_name IS NULL OR coalesce(tier, 0) NOT IN (1, 2, 3)
                THEN 'unusable'
            WHEN NOT EXISTS (
                FROM rides r JOIN parks p USING (park_id)
                WHERE trim(p.park_name, ' ') = sheet_park AND trim(r.ride_name, ' ') = sheet_ride
            ) THEN 'unmatched'
            WHEN tier > sheet_tier THEN 'conflicting' END AS problem
    FROM tier_sheet s
    LEFT JOIN sheet_tiers ON sheet_park = trim(park_name, ' ') AND sheet_ride = trim(ride_name, ' ')
)
WHERE problem IS NOT NULL
GROUP BY ALL
