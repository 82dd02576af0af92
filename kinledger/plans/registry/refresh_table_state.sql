-- uses: state_rows, registered_reach
SELECT s.table_name, current_mode, coalesce(reached_lsn, last_streaming_lsn) AS last_streaming_lsn,
    reload_export_id, reload_start_lsn,
    if(reached_lsn IS NULL, updated_at, TIMESTAMP '2025-03-11 12:00:00') AS updated_at,
    reached_lsn IS NOT NULL AS was_updated
FROM state_rows s
LEFT JOIN registered_reach r
    ON r.table_name = s.table_name AND file_type = 'streaming' AND current_mode = 'streaming'
    AND reached_pos > coalesce(last_pos, '')
