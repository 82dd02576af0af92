-- uses: reload_spans
SELECT export_id, table_name, start_marker_lsn,
    (
        SELECT first(export_id ORDER BY start_pos, export_id) FROM reload_spans later
        WHERE later.table_name = r.table_name AND later.start_pos > r.start_pos
    ) AS superseded_by,
    floor((epoch_us(TIMESTAMP '2025-03-11 12:00:00') - epoch_us(created_at)) / 1e6)::BIGINT AS open_seconds
FROM reload_spans r
WHERE status = 'active'
