-- uses: training_set
SELECT park_name, park_id, coalesce(code, 0)::INT AS park_encoded, code IS NOT NULL AS known
FROM parks
LEFT JOIN (
    SELECT park_name, row_number() OVER (ORDER BY park_name) - 1 AS code
    FROM (SELECT DISTINCT park_name FROM training_set WHERE tier IS NOT NULL)
) USING (park_name)
