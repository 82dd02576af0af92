-- uses: registry_entries
SELECT file_path, table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY end_pos, file_type, file_path) AS load_order,
    batch_timestamp, file_type, end_lsn, row_count
FROM registry_entries
WHERE end_pos > '0000080000000000'
