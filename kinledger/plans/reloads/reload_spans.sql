-- The registry of reloads after all markers, with positions; 'open' sorts above every position.
-- uses: logged_markers
WITH opened AS (
    SELECT * FROM reload_operations
    UNION ALL
    SELECT export_id, table_name, lsn, NULL, 'active', received_at
    FROM logged_markers
    WHERE marker_action = 'EXPORT_START' AND export_id NOT IN (SELECT export_id FROM reload_operations)
    QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY pos) = 1
), started AS (
    SELECT *,
        lpad(split_part(start_marker_lsn, '/', 1), 8, '0') || lpad(split_part(start_marker_lsn, '/', 2), 8, '0')
            AS start_pos
    FROM opened
), answered AS (
    SELECT *, (
        SELECT arg_min(lsn, pos) FROM logged_markers m
        WHERE marker_action = 'EXPORT_END' AND status = 'active' AND pos > start_pos
            AND m.export_id = started.export_id AND m.table_name = started.table_name
    ) AS found
    FROM started
), merged AS (
    SELECT export_id, table_name, start_marker_lsn, coalesce(found, end_marker_lsn) AS end_marker_lsn,
        if(found IS NULL, status, 'completed') AS status, created_at, start_pos
    FROM answered
)
SELECT *,
    CASE WHEN end_marker_lsn IS NULL THEN 'open'
        ELSE lpad(split_part(end_marker_lsn, '/', 1), 8, '0') || lpad(split_part(end_marker_lsn, '/', 2), 8, '0')
    END AS end_pos
FROM merged
