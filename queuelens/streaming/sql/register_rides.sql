-- uses: parse_live_polls
SELECT park_id, ride_id, ride_name, tier, false AS inserted FROM rides
UNION ALL
SELECT park_id, ride_id, first(ride_name ORDER BY polled_at, poll_id, position), NULL, true
FROM parse_live_polls
JOIN park_config USING (entity_id)
JOIN parks ON park_name = name
ANTI JOIN rides USING (park_id, ride_id)
WHERE ride_id <> ''
GROUP BY park_id, ride_id
