-- uses: registry_entries
SELECT table_name, current_mode,
    CASE WHEN current_mode = 'reloading' THEN (
        SELECT coalesce(sum(row_count), 0)::BIGINT FROM registry_entries e
        WHERE e.table_name = s.table_name AND file_type = 'full_reload' AND end_lsn = reload_start_lsn
    ) END AS exported_rows,
    count(*) OVER () AS total_tables,
    count(*) FILTER (current_mode = 'streaming') OVER () AS completed_tables,
    count(*) FILTER (current_mode IN ('streaming', 'reloading')) OVER () AS active_tables
FROM table_state s
