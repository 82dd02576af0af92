-- uses: delivered_lines
WITH observed AS (
    SELECT unique_id, delivered_at,
        {first_name: lower(first_name), surname: lower(surname), dob: dob, city: lower(city), email: lower(email),
            cluster_label: cluster_label} AS person
    FROM delivered_lines
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY unique_id, delivered_at ORDER BY file_name, line_no) = 1
), changed AS (
    SELECT * FROM observed
    QUALIFY person IS DISTINCT FROM lag(person) OVER (PARTITION BY unique_id ORDER BY delivered_at)
)
SELECT unique_id, (row_number() OVER in_time)::INTEGER AS version_no, person.*,
    delivered_at AS valid_from, lead(delivered_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changed
WINDOW in_time AS (PARTITION BY unique_id ORDER BY delivered_at)
