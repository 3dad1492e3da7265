-- Typical recent waits within the usual opening hours of their continent.
-- uses: recent_waits
SELECT *
FROM recent_waits
WHERE wait_time <= 180
    AND CASE WHEN continent IN ('North America', 'Europe') THEN clock_hour BETWEEN 9 AND 23
        WHEN continent = 'Oceania' THEN clock_hour BETWEEN 10 AND 18
        ELSE clock_hour BETWEEN 9 AND 22 END
