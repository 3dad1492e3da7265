-- uses: recent_waits
SELECT column_name,
    CASE WHEN column_name = 'ts' THEN 'timestamp' WHEN column_name = 'utc_date' THEN 'date'
        WHEN column_name IN ('wait_time', 'utc_hour', 'local_hour') THEN 'int'
        ELSE 'string' END AS data_type,
    counts[2] AS non_nulls, counts[1] - counts[2] AS nulls,
    100 * (counts[1] - counts[2]) / nullif(counts[1], 0) AS null_pct, counts[3] AS distinct_values
FROM (
    UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
        FROM (
            SELECT park_name, country, continent, ride_name, ts, weekday, status, wait_time, evento,
                utc_date, utc_hour, local_hour
            FROM recent_waits
        )
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts
)
