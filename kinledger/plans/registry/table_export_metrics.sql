-- uses: registry_entries, logged_changes
WITH entries AS (
    SELECT *, file_type = 'streaming' AS streamed, coalesce(octet_length(file_bytes), 0) AS bytes
    FROM registry_entries LEFT JOIN stored_files USING (file_path)
), tables AS (
    SELECT table_name, current_mode,
        max(batch_timestamp) FILTER (streamed) AS last_streaming_at,
        max(batch_timestamp) FILTER (file_type = 'full_reload') AS last_reload_at,
        count(DISTINCT batch_timestamp) AS folder_count,
        sum(row_count) FILTER (streamed) / count(DISTINCT batch_timestamp) FILTER (streamed) AS avg_batch_rows,
        sum(bytes) FILTER (streamed) / count(DISTINCT batch_timestamp) FILTER (streamed) AS avg_batch_bytes,
        coalesce(max(end_pos) FILTER (streamed), '') AS reached_pos
    FROM table_state FULL JOIN entries USING (table_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (reached_pos),
    (SELECT count(*) FROM logged_changes c WHERE c.table_name = tables.table_name AND pos > reached_pos)
        AS pending_changes
FROM tables
