-- Every delivered line but headers and empty ones, with its values and the reason to reject it, if any.
WITH split AS (
    SELECT *,
        regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){6}') AS well_formed,
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM person_csv
    WHERE line_no <> 1 AND line_text <> ''
), stripped AS (
    SELECT *, [regexp_replace(f, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR f IN fields] AS bare
    FROM split
)
SELECT file_name, line_no, delivered_at, line_text,
    CASE
        WHEN NOT well_formed THEN 'field_count'
        WHEN NOT regexp_full_match(bare[1], '[+-]?[0-9]{1,18}') THEN 'unique_id'
        WHEN fields[4] <> '' AND NOT (
            regexp_full_match(fields[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND fields[4] NOT LIKE '0000%' AND try_cast(fields[4] AS DATE) IS NOT NULL
        ) THEN 'dob'
        WHEN fields[7] <> '' AND NOT regexp_full_match(bare[7], '[+-]?[0-9]{1,18}') THEN 'cluster'
        WHEN greatest(length(bare[2]), length(bare[3]), length(bare[5])) > 100 OR length(bare[6]) > 200 THEN 'too_long'
    END AS reason,
    try_cast(bare[1] AS BIGINT) AS unique_id,
    nullif(bare[2], '') AS first_name,
    nullif(bare[3], '') AS surname,
    try_cast(fields[4] AS DATE) AS dob,
    nullif(bare[5], '') AS city,
    nullif(bare[6], '') AS email,
    try_cast(bare[7] AS BIGINT) AS cluster_label
FROM stripped
