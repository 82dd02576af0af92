-- uses: stage_person_records
SELECT unique_id AS person_id, first_name, surname, concat(first_name, ' ', surname) AS full_name, dob,
    date_part('year', age(loaded_at::DATE, dob))::INTEGER AS age, city, email, cluster_label AS cluster_id,
    loaded_at, loaded_at AS created_at, loaded_at AS updated_at
FROM stage_person_records
QUALIFY row_number() OVER (PARTITION BY cluster_label, email ORDER BY unique_id) = 1
