WITH tables AS (
    SELECT 'person_records' AS dataset, count(*) AS row_count, count(DISTINCT unique_id) AS distinct_ids,
        ['unique_id', 'first_name', 'surname', 'dob', 'city', 'email', 'cluster_label'] AS names,
        ['bigint', 'string', 'string', 'date', 'string', 'string', 'bigint'] AS types,
        [count(unique_id), count(first_name), count(surname), count(dob), count(city), count(email),
            count(cluster_label)] AS filled
    FROM person_records
    UNION ALL
    SELECT 'historical_persons', count(*), count(DISTINCT unique_id),
        ['unique_id', 'full_name', 'first_name', 'surname', 'dob', 'birth_place', 'postcode_fake', 'occupation'],
        repeat(['string'], 8),
        [count(unique_id), count(full_name), count(first_name), count(surname), count(dob), count(birth_place),
            count(postcode_fake), count(occupation)]
    FROM historical_persons
)
SELECT dataset, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS ordinal,
    unnest(types) AS data_type, row_count, row_count - unnest(filled) AS null_count, distinct_ids
FROM tables
