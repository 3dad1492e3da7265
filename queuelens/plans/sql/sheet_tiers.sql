-- The lowest valid tier that the sheet gives each pair of trimmed names.
SELECT trim(park_name, ' ') AS sheet_park, trim(ride_name, ' ') AS sheet_ride,
    min(tier) AS sheet_tier
FROM tier_sheet
WHERE tier IN (1, 2, 3)
GROUP BY ALL
