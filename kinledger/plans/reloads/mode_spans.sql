-- Each exported table's mode above position from_pos and up to to_pos, found marker by marker.
-- uses: logged_markers, scoped_tables
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY pos) AS step FROM logged_markers
), states (table_name, step, from_pos, state) AS (
    SELECT table_name, 0::BIGINT, '', [coalesce(current_mode, 'pending_reload'), reload_export_id, reload_start_lsn]
    FROM scoped_tables LEFT JOIN table_state USING (table_name)
    UNION ALL
    SELECT steps.table_name, steps.step, pos,
        CASE
            WHEN marker_action = 'EXPORT_START' AND export_id IS DISTINCT FROM state[2]
                THEN ['reloading', export_id, lsn]
            WHEN marker_action = 'EXPORT_END' AND export_id = state[2] THEN ['streaming', NULL, NULL]
            ELSE state
        END
    FROM states JOIN steps ON steps.table_name = states.table_name AND steps.step = states.step + 1
)
SELECT table_name, from_pos, lead(from_pos, 1, 'open') OVER (PARTITION BY table_name ORDER BY step) AS to_pos,
    state[1] AS current_mode, state[2] AS reload_export_id, state[3] AS reload_start_lsn
FROM states
