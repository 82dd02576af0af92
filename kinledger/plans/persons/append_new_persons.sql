-- uses: delivered_lines
SELECT unique_id, first_name, surname, dob, city, email, cluster_label, file_name AS source_file
FROM delivered_lines
WHERE reason IS NULL AND unique_id NOT IN (SELECT unique_id FROM person_records)
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY delivered_at, file_name, line_no) = 1
UNION ALL
SELECT *, NULL FROM person_records
