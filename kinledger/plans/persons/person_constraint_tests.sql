WITH results (column_name, test_name, failures) AS (
    SELECT 'unique_id', 'not_null', count(*) FROM person_records WHERE unique_id IS NULL
    UNION ALL SELECT 'unique_id', 'unique', count(*)
        FROM (SELECT unique_id FROM person_records GROUP BY unique_id HAVING count(unique_id) > 1)
    UNION ALL SELECT 'first_name', 'max_length', count(*) FROM person_records WHERE length(first_name) > 100
    UNION ALL SELECT 'surname', 'max_length', count(*) FROM person_records WHERE length(surname) > 100
    UNION ALL SELECT 'city', 'max_length', count(*) FROM person_records WHERE length(city) > 100
    UNION ALL SELECT 'email', 'max_length', count(*) FROM person_records WHERE length(email) > 200
)
SELECT 'raw_persons' AS subject, *, failures = 0 AS passed FROM results
