-- uses: registry_entries
SELECT max(batch_timestamp) FILTER (file_type = 'streaming') AS current_batch,
    (SELECT count(*) FROM table_state WHERE current_mode IN ('streaming', 'reloading')) AS active_tables,
    EXISTS (FROM table_state WHERE current_mode = 'streaming') AS is_ready,
    (SELECT count(*) FROM reload_operations WHERE status = 'active') AS active_reloads,
    count(DISTINCT (table_name, batch_timestamp)) AS total_folders,
    count(*) AS total_files,
    coalesce(sum(row_count), 0)::BIGINT AS total_rows,
    (SELECT coalesce(sum(octet_length(file_bytes)), 0)::BIGINT FROM stored_files) AS disk_bytes,
    floor((epoch_us(TIMESTAMP '2025-03-11 12:00:00')
        - epoch_us(min(batch_timestamp) FILTER (end_pos > '0000080000000000'))) / 1e6)::BIGINT
            AS oldest_unprocessed_seconds
FROM registry_entries
