-- The highest position that each table's files of each type have reached.
-- uses: registry_rows
SELECT table_name, file_type, max(end_pos) AS reached_pos, arg_max(end_lsn, end_pos) AS reached_lsn
FROM registry_rows
GROUP BY ALL
