-- uses: logged_markers, reload_spans
SELECT lsn, m.table_name, marker_action, export_id,
    CASE
        WHEN marker_action = 'EXPORT_START' THEN if(pos = start_pos, 'ok', 'repeated_start')
        WHEN start_pos IS NULL OR start_pos >= pos THEN 'no_start'
        WHEN m.table_name <> r.table_name THEN 'wrong_table'
        WHEN pos = end_pos THEN 'ok'
        ELSE 'repeated_end'
    END AS verdict
FROM logged_markers m
LEFT JOIN reload_spans r USING (export_id)
