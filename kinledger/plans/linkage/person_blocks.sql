-- The groups of two or more records that agree under a blocking rule.
-- uses: cleaned_persons
SELECT *, count(*) AS record_count, count(*) * (count(*) - 1) // 2 AS pair_count
FROM (
    SELECT 0 AS match_key, first_name AS value_1, surname AS value_2 FROM cleaned_persons
    UNION ALL SELECT 1, surname, dob::VARCHAR FROM cleaned_persons
    UNION ALL SELECT 2, email, NULL FROM cleaned_persons
    UNION ALL SELECT 3, first_name, city FROM cleaned_persons
)
WHERE value_1 IS NOT NULL AND (value_2 IS NOT NULL OR match_key = 2)
GROUP BY match_key, value_1, value_2
HAVING count(*) > 1
