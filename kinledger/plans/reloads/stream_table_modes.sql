-- uses: mode_spans, changes_with_mode, state_rows
WITH streamed AS (
    SELECT table_name, arg_max(lsn, pos) AS last_streaming_lsn
    FROM (
        SELECT table_name, lsn, pos FROM changes_with_mode WHERE current_mode = 'streaming'
        UNION ALL SELECT table_name, last_streaming_lsn, last_pos FROM state_rows
    )
    GROUP BY table_name
)
SELECT table_name, current_mode, last_streaming_lsn, reload_export_id, reload_start_lsn
FROM mode_spans
LEFT JOIN streamed USING (table_name)
WHERE to_pos = 'open'
