-- uses: reload_spans
WITH others AS (
    SELECT a.export_id, a.table_name, a.table_name = b.table_name AS same_table,
        b.start_pos <= a.start_pos AND a.start_pos < b.end_pos AS open_at_start,
        greatest(a.start_pos, b.start_pos) < least(a.end_pos, b.end_pos) AS overlap
    FROM reload_spans a
    LEFT JOIN reload_spans b ON a.export_id <> b.export_id
)
SELECT export_id, table_name, count(*) FILTER (open_at_start) AS others_open_at_start,
    count(*) FILTER (overlap AND NOT same_table) AS other_table_overlaps,
    count(*) FILTER (overlap AND same_table) AS same_table_overlaps
FROM others
GROUP BY ALL
