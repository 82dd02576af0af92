-- Person records in the form in which they are compared.
SELECT unique_id, nullif(lower(trim(first_name, ' ')), '') AS first_name,
    nullif(lower(trim(surname, ' ')), '') AS surname,
    dob, nullif(lower(trim(city, ' ')), '') AS city, nullif(lower(trim(email, ' ')), '') AS email, cluster_label
FROM person_records
