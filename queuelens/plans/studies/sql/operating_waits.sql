-- The distinct readings of operating rides.
-- uses: distinct_waits
SELECT * FROM distinct_waits WHERE status = 'OPERATING'
