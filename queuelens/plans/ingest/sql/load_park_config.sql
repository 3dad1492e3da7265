-- uses: event_days
SELECT name, entity_id, timezone, coalesce(operator, 'Independent') AS operator, park_id,
    coalesce(len(eventos), 0) AS events_listed,
    events_listed - coalesce(usable, 0) AS events_unusable,
    coalesce(n_names, 0) AS event_names,
    coalesce(n_days, 0) AS event_days
FROM park_config
LEFT JOIN parks ON park_name = name
LEFT JOIN (
    SELECT park_name AS name, count(DISTINCT position) AS usable,
        count(DISTINCT event_name) AS n_names, count(DISTINCT event_date) AS n_days
    FROM event_days
    GROUP BY ALL
) USING (name)
