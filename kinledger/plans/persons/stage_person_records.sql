SELECT unique_id, lower(trim(first_name, ' ')) AS first_name, lower(trim(surname, ' ')) AS surname, dob,
    lower(trim(city, ' ')) AS city, lower(trim(email, ' ')) AS email, cluster_label,
    TIMESTAMP '2026-02-28 06:00:00' AS loaded_at
FROM person_records
WHERE unique_id IS NOT NULL
