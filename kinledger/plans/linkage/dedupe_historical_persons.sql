WITH RECURSIVE kept AS (
    SELECT unique_id,
        [nullif(lower(trim(v, ' ')), '') FOR v IN [first_name, surname, dob, birth_place, postcode_fake]] AS v
    FROM (SELECT DISTINCT * FROM historical_persons)
    QUALIFY count(*) OVER (PARTITION BY unique_id) = 1
), cells AS (
    SELECT *, count(term) OVER (PARTITION BY place, term) / count(term) OVER (PARTITION BY place) AS share
    FROM (SELECT unique_id, generate_subscripts(v, 1) AS place, unnest(v) AS term FROM kept)
), described AS (
    SELECT unique_id, list(term ORDER BY place) AS terms, list(share ORDER BY place) AS shares FROM cells GROUP BY ALL
), same_names AS (
    SELECT l.unique_id AS id_l, r.unique_id AS id_r FROM kept l JOIN kept r ON l.v[1] = r.v[1] AND l.v[2] = r.v[2]
    WHERE l.unique_id <> r.unique_id
), candidates AS (
    SELECT * FROM same_names
    UNION SELECT l.unique_id, r.unique_id FROM kept l JOIN kept r ON l.v[2] = r.v[2] AND l.v[3] = r.v[3]
    UNION SELECT l.unique_id, r.unique_id FROM kept l JOIN kept r ON l.v[5] = r.v[5]
), chance AS (
    SELECT (SELECT count(*) FROM same_names) / 0.7::DOUBLE / nullif(count(*) * (count(*) - 1), 0) AS p FROM kept
), links AS (
    SELECT id_l, id_r
    FROM candidates
    JOIN described l ON l.unique_id = id_l
    JOIN described r ON r.unique_id = id_r
    WHERE list_product([
            CASE l.terms[i] = r.terms[i] WHEN true THEN 0.8 / l.shares[i] WHEN false THEN 0.2 ELSE 1 END
            FOR i IN range(1, 6)
        ])
        * (SELECT p / (1 - p) FROM chance WHERE p > 0 AND p < 1) >= 9
), reach (unique_id, reached_from) AS (
    SELECT unique_id, unique_id FROM kept
    UNION
    SELECT id_r, reached_from FROM reach JOIN links ON id_l = unique_id WHERE reached_from < id_r
)
SELECT unique_id, min(reached_from) AS cluster_id, count(*) OVER (PARTITION BY min(reached_from)) AS cluster_size
FROM reach
GROUP BY unique_id
