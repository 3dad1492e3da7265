-- uses: sheet_tiers
SELECT park_id, ride_id, r.tier AS old_tier, sheet_tier, coalesce(sheet_tier, r.tier) AS tier,
    coalesce(sheet_tier, r.tier) IS DISTINCT FROM r.tier AS changed
FROM rides r
LEFT JOIN parks USING (park_id)
LEFT JOIN sheet_tiers ON sheet_park = trim(park_name, ' ') AND sheet_ride = trim(ride_name, ' ')
