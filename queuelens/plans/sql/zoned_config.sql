-- The configuration entries that have a valid timezone.
SELECT name, entity_id, continent, country, timezone, coalesce(operator, 'Independent') AS operator
FROM park_config
WHERE timezone IN (SELECT name FROM pg_timezone_names())
