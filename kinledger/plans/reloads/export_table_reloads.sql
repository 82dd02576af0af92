-- uses: reload_spans, row_effects
SELECT export_id, row_key, table_name, table_name || strftime(created_at, '/%Y-%m-%dT%H-%M-%S') AS folder,
    start_marker_lsn AS start_lsn, row_data
FROM reload_spans
JOIN row_effects USING (table_name)
WHERE pos < start_pos AND export_id NOT IN (SELECT export_id FROM reload_operations)
QUALIFY row_number() OVER (PARTITION BY export_id, row_key ORDER BY pos DESC) = 1 AND row_data IS NOT NULL
