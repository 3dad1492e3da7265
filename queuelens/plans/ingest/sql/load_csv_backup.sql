WITH split AS (
    SELECT file_path, line_no,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM backup_lines
), typed AS (
    SELECT *,
        try_cast(regexp_extract(f[1], '^[\d-]+T[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ) AS ts,
        try_cast(regexp_extract(f[6], '^[+-]?\d+$') AS INT) AS wait_time,
        len(f) = 7 AND ts IS NOT NULL AND f[3] <> ''
            AND (f[6] = '' OR wait_time IS NOT NULL) AS is_valid
    FROM split
)
SELECT file_path, line_no,
    CASE WHEN EXISTS (FROM wait_times w WHERE w.ride_id = t.f[3] AND w.ts = t.ts) THEN 'known'
        WHEN row_number() OVER (PARTITION BY f[3], ts ORDER BY file_path, line_no) > 1
            THEN 'repeated'
        ELSE 'inserted' END AS outcome,
    f[3] AS ride_id, nullif(f[4], '') AS ride_name, ts, nullif(f[5], '') AS status, wait_time,
    nullif(f[7], '') AS evento
FROM typed t
WHERE is_valid
UNION ALL BY NAME
SELECT file_path, line_no,
    CASE WHEN f[1] = 'timestamp' THEN 'header' ELSE 'rejected' END AS outcome
FROM typed
WHERE NOT is_valid
