-- uses: parse_live_polls, zoned_config
SELECT name AS park_name, timezone(timezone, polled_at)::DATE AS local_date,
    coalesce(continent, 'unknown') || '/' || coalesce(country, 'unknown') || '/'
        || regexp_replace(name, '[ /]', '_', 'g') AS folder,
    count(*) AS n_rows,
    count(DISTINCT nullif(ride_name, '')) AS ride_names,
    sum(wait_time)::BIGINT AS wait_sum,
    min(polled_at) AS first_ts,
    max(polled_at) AS last_ts
FROM parse_live_polls JOIN zoned_config USING (entity_id)
GROUP BY ALL
