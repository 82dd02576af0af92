-- uses: reload_spans, logged_changes
SELECT export_id, lsn, row_number() OVER (PARTITION BY export_id ORDER BY pos) AS apply_order,
    table_name, change_type, row_data
FROM reload_spans
JOIN logged_changes USING (table_name)
WHERE pos > start_pos AND pos <= end_pos
