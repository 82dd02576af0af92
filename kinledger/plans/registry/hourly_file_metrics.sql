-- uses: registry_entries
SELECT date_trunc('hour', batch_timestamp) AS hour_start, count(DISTINCT table_name) AS table_count,
    count(DISTINCT (table_name, batch_timestamp)) AS folder_count, count(*) AS file_count,
    count(*) FILTER (file_type = 'streaming') AS streaming_files,
    count(DISTINCT (table_name, batch_timestamp)) FILTER (file_type = 'full_reload') AS reload_count,
    file_count / folder_count AS files_per_folder,
    coalesce(sum(octet_length(file_bytes)), 0) / folder_count AS bytes_per_folder
FROM registry_entries
LEFT JOIN stored_files USING (file_path)
GROUP BY hour_start
