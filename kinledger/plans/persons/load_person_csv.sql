-- uses: delivered_lines
SELECT unique_id, first_name, surname, dob, city, email, cluster_label
FROM delivered_lines
WHERE file_name NOT IN (SELECT file_name FROM delivered_lines WHERE reason IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY delivered_at, file_name, line_no) = 1
