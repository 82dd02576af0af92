-- uses: stage_person_records
WITH ids AS (
    SELECT 'raw_persons' AS subject, unique_id::VARCHAR AS id FROM person_records
    UNION ALL SELECT 'raw_events', lower(event_id) FROM event_feed
    UNION ALL SELECT 'staged_persons', unique_id::VARCHAR FROM stage_person_records
), failing AS (
    SELECT subject, 'not_null' AS test_name FROM ids WHERE id IS NULL
    UNION ALL SELECT subject, 'unique' FROM ids WHERE id IS NOT NULL GROUP BY subject, id HAVING count(*) > 1
)
SELECT subject, test_name, count(failing.subject) AS failures, failures = 0 AS passed
FROM (SELECT subject, unnest(['not_null', 'unique']) AS test_name
    FROM unnest(['raw_persons', 'raw_events', 'staged_persons']) AS subjects (subject))
LEFT JOIN failing USING (subject, test_name)
GROUP BY subject, test_name
