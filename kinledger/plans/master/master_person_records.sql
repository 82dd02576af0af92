-- uses: cleaned_persons, cluster_scored_pairs
WITH voted AS (
    SELECT *,
        count(first_name) OVER (PARTITION BY cluster_id, first_name) AS for_first_name,
        count(surname) OVER (PARTITION BY cluster_id, surname) AS for_surname,
        count(dob) OVER (PARTITION BY cluster_id, dob) AS for_dob,
        count(city) OVER (PARTITION BY cluster_id, city) AS for_city,
        count(email) OVER (PARTITION BY cluster_id, email) AS for_email
    FROM cleaned_persons
    JOIN cluster_scored_pairs USING (unique_id)
)
SELECT cluster_id AS master_id,
    first(first_name ORDER BY for_first_name DESC, first_name) AS first_name,
    first(surname ORDER BY for_surname DESC, surname) AS surname,
    first(dob ORDER BY for_dob DESC, dob) AS dob,
    first(city ORDER BY for_city DESC, city) AS city,
    first(email ORDER BY for_email DESC, email) AS email,
    count(*) AS record_count
FROM voted
GROUP BY cluster_id
