-- uses: zoned_config
WITH answers AS (
    SELECT DISTINCT fetch_id, fetched_at, park_id,
        timezone(timezone, fetched_at)::DATE AS schedule_date,
        CASE WHEN json_valid(payload) THEN json_extract(payload, '$.schedule[*]') END AS entries
    FROM schedule_polls JOIN zoned_config USING (entity_id) JOIN parks ON park_name = name
), first_entries AS (
    SELECT fetch_id, fetched_at, park_id, schedule_date,
        first(entry ->> 'openingTime' ORDER BY position) AS opens,
        first(entry ->> 'closingTime' ORDER BY position) AS closes
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM answers
    )
    WHERE (entry ->> 'date') = schedule_date::VARCHAR AND (entry ->> 'type') = 'OPERATING'
    GROUP BY ALL
), offers AS (
    SELECT *,
        try_cast(regexp_extract(opens, '^[\d-]+T[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ) AS opening,
        try_cast(regexp_extract(closes, '^[\d-]+T[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ) AS closing
    FROM first_entries
)
SELECT *, false AS inserted FROM park_schedules
UNION ALL
SELECT park_id, schedule_date, opening, closing, true
FROM offers ANTI JOIN park_schedules USING (park_id, schedule_date)
WHERE opening IS NOT NULL AND closing IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY park_id, schedule_date ORDER BY fetched_at, fetch_id) = 1
