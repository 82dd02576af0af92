-- uses: cleaned_persons
WITH found AS (
    SELECT l.unique_id AS unique_id_l, r.unique_id AS unique_id_r, 0 AS rule
    FROM cleaned_persons l JOIN cleaned_persons r USING (first_name, surname)
    UNION ALL SELECT l.unique_id, r.unique_id, 1 FROM cleaned_persons l JOIN cleaned_persons r USING (surname, dob)
    UNION ALL SELECT l.unique_id, r.unique_id, 2 FROM cleaned_persons l JOIN cleaned_persons r USING (email)
    UNION ALL SELECT l.unique_id, r.unique_id, 3 FROM cleaned_persons l JOIN cleaned_persons r USING (first_name, city)
)
SELECT unique_id_l, unique_id_r, min(rule) AS match_key
FROM found
WHERE unique_id_l < unique_id_r
GROUP BY ALL
