-- uses: registry_rows
WITH marked AS (
    SELECT *, file_type = 'streaming' AS streamed, created_at > TIMESTAMP '2025-03-11 09:30:00' AS recent,
        max(batch_timestamp) FILTER (file_type = 'streaming') OVER () AS latest
    FROM registry_rows
)
SELECT arg_max(end_lsn, end_pos) AS highest_lsn, max(latest) AS last_batch,
    count(DISTINCT table_name) FILTER (streamed AND batch_timestamp = latest) AS last_batch_tables,
    arg_max(end_lsn, end_pos) FILTER (streamed AND batch_timestamp < latest) AS safe_lsn,
    last(file_id ORDER BY created_at, file_id) FILTER (recent) AS recent_file_id,
    last(file_path ORDER BY created_at, file_id) FILTER (recent) AS recent_file_path
FROM marked
