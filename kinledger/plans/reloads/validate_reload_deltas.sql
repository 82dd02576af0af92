-- uses: reload_spans, apply_reload_deltas, logged_markers
SELECT r.export_id, r.table_name, status, count(d.lsn) AS delta_count,
    count(*) FILTER (change_type = 'Insert') - count(*) FILTER (change_type = 'Delete') AS net_rows,
    arg_min(d.lsn, apply_order) AS first_lsn, arg_max(d.lsn, apply_order) AS last_lsn,
    rows_exported, count(d.lsn) / nullif(rows_exported, 0) AS delta_ratio
FROM reload_spans r
LEFT JOIN apply_reload_deltas d USING (export_id)
LEFT JOIN logged_markers m ON m.lsn = end_marker_lsn
GROUP BY r.export_id, r.table_name, status, rows_exported
