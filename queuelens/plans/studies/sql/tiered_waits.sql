-- The operating readings of rides that the sheet classifies, under trimmed names.
-- uses: operating_waits
SELECT * REPLACE (trim(park_name, ' ') AS park_name, trim(ride_name, ' ') AS ride_name)
FROM operating_waits
WHERE tier IS NOT NULL
