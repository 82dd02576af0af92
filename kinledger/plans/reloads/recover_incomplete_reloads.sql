-- uses: reload_spans, registry_entries
WITH active AS (
    SELECT o.export_id, o.table_name, count(file_id) AS file_count,
        count(*) FILTER (sha256(file_bytes) = sha256_hex) AS intact_count,
        CASE WHEN r.status = 'completed' THEN r.end_marker_lsn END AS end_marker_lsn
    FROM reload_operations o
    JOIN reload_spans r USING (export_id)
    LEFT JOIN registry_entries e
        ON e.table_name = o.table_name AND e.end_lsn = o.start_marker_lsn AND file_type = 'full_reload'
    LEFT JOIN stored_files USING (file_path)
    WHERE o.status = 'active'
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN end_marker_lsn IS NOT NULL THEN 'complete'
        WHEN file_count > 0 AND intact_count = file_count THEN 'resume'
        ELSE 'restart'
    END AS decision
FROM active
