-- The gammas of every pair that blocking, training or the labels bring together, with both records as l and r.
-- uses: cleaned_persons, block_candidate_pairs
WITH wanted AS (
    SELECT unique_id_l, unique_id_r FROM block_candidate_pairs
    UNION SELECT l.unique_id, r.unique_id FROM cleaned_persons l JOIN cleaned_persons r USING (first_name, dob)
    UNION SELECT l.unique_id, r.unique_id FROM cleaned_persons l JOIN cleaned_persons r USING (cluster_label)
), pairs AS (
    SELECT unique_id_l, unique_id_r, l, r,
        [l.first_name, r.first_name, l.surname, r.surname, l.email, r.email,
            nullif(split_part(l.email, '@', 1), ''), nullif(split_part(r.email, '@', 1), '')] AS texts
    FROM wanted
    JOIN cleaned_persons l ON l.unique_id = unique_id_l
    JOIN cleaned_persons r ON r.unique_id = unique_id_r
    WHERE unique_id_l < unique_id_r
), alphabets AS (
    SELECT *, list_aggregate(list_distinct(flatten([string_split(t, '') FOR t IN texts])), 'string_agg', '') AS alphabet
    FROM pairs
), recoded AS (
    -- DuckDB's similarities count bytes, so each code point of a pair is first given a byte of its own.
    SELECT *, [translate(t, alphabet, bytes) FOR t IN texts] AS a
    FROM (SELECT *, list_aggregate([chr(c::INTEGER) FOR c IN range(1, 128)], 'string_agg', '') AS bytes FROM alphabets)
), dated AS (
    SELECT *, l.dob::VARCHAR AS day_l, r.dob::VARCHAR AS day_r FROM recoded
), typos AS (
    SELECT *, [i FOR i IN range(1, 11) IF day_l[i] <> day_r[i]] AS off FROM dated
)
SELECT unique_id_l, unique_id_r, l, r,
    CASE
        WHEN l.first_name IS NULL OR r.first_name IS NULL THEN -1
        WHEN l.first_name = r.first_name THEN 3
        WHEN jaro_winkler_similarity(a[1], a[2]) >= 0.9 - 1e-9 THEN 2
        WHEN jaro_winkler_similarity(a[1], a[2]) >= 0.8 - 1e-9 AND jaro_similarity(a[1], a[2]) > 0.7 + 1e-9 THEN 1
        ELSE 0
    END AS gamma_first_name,
    CASE
        WHEN l.surname IS NULL OR r.surname IS NULL THEN -1
        WHEN l.surname = r.surname THEN 3
        WHEN jaro_similarity(a[3], a[4]) >= 0.9 - 1e-9 THEN 2
        WHEN jaro_similarity(a[3], a[4]) >= 0.7 - 1e-9 THEN 1
        ELSE 0
    END AS gamma_surname,
    CASE
        WHEN l.dob IS NULL OR r.dob IS NULL THEN -1
        WHEN l.dob = r.dob THEN 5
        WHEN len(off) = 1 THEN 4
        WHEN off = [off[1], off[1] + 1] AND day_l[off[1]] = day_r[off[2]] AND day_l[off[2]] = day_r[off[1]] THEN 4
        WHEN abs(l.dob - r.dob) <= 30 THEN 3
        WHEN abs(l.dob - r.dob) <= 365 THEN 2
        WHEN abs(l.dob - r.dob) <= 3652 THEN 1
        ELSE 0
    END AS gamma_dob,
    coalesce((l.city = r.city)::INTEGER, -1) AS gamma_city,
    CASE
        WHEN l.email IS NULL OR r.email IS NULL THEN -1
        WHEN l.email = r.email THEN 4
        WHEN a[7] = a[8] THEN 3
        WHEN jaro_winkler_similarity(a[5], a[6]) >= 0.88 - 1e-9 THEN 2
        WHEN jaro_winkler_similarity(a[7], a[8]) >= 0.88 - 1e-9 THEN 1
        ELSE 0
    END AS gamma_email
FROM typos
