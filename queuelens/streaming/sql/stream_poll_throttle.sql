-- uses: zoned_config
WITH RECURSIVE polls AS (
    SELECT DISTINCT poll_id, entity_id, timezone(timezone, polled_at)::DATE AS local_date, polled_at
    FROM live_polls JOIN zoned_config USING (entity_id)
    WHERE payload IS NOT NULL
), kept AS (
    SELECT *, 1 AS kept_no
    FROM polls
    QUALIFY row_number() OVER (PARTITION BY entity_id, local_date ORDER BY polled_at, poll_id) = 1
    UNION ALL
    SELECT p.*, k.kept_no + 1
    FROM kept k JOIN polls p USING (entity_id, local_date)
    WHERE p.polled_at >= k.polled_at + INTERVAL 900 SECOND
    QUALIFY row_number() OVER (PARTITION BY k.poll_id ORDER BY p.polled_at, p.poll_id) = 1
)
SELECT * FROM kept
