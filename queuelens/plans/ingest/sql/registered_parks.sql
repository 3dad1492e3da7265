-- The parks after delivering ones were added, without the ids, which are free to choose.
-- uses: parse_live_polls
SELECT park_name, country, continent, false AS inserted FROM parks
UNION ALL
SELECT name, country, continent, true
FROM park_config
WHERE name NOT IN (SELECT park_name FROM parks)
    AND entity_id IN (SELECT entity_id FROM parse_live_polls)
