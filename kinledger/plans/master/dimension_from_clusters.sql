-- uses: stage_person_records, cluster_scored_pairs
SELECT unique_id AS person_id, cluster_id, first_name, surname, concat(first_name, ' ', surname) AS full_name,
    dob, city, email, count(*) OVER grain AS record_count
FROM stage_person_records
JOIN cluster_scored_pairs USING (unique_id)
WINDOW grain AS (PARTITION BY cluster_id, email)
QUALIFY unique_id = min(unique_id) OVER grain
