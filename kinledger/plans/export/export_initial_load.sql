-- uses: scoped_tables
WITH tables AS (
    SELECT table_name, (row_number() OVER (ORDER BY size_bytes NULLS LAST, table_name))::INTEGER AS export_order,
        [c.column_name FOR c IN column_defs] AS names
    FROM scoped_tables
), counted AS (
    SELECT table_name, count(*) AS row_count,
        sum(len([n FOR n IN names IF json_extract_string(row_data, '$."' || n || '"') IS NULL])) AS null_cells
    FROM source_rows JOIN tables USING (table_name)
    GROUP BY table_name
)
SELECT table_name, export_order, table_name || '/2025-03-11T10-00-00' AS folder, array_to_string(names, ',') AS header,
    coalesce(row_count, 0) AS row_count, coalesce(null_cells, 0)::BIGINT AS null_cells, 'streaming' AS current_mode
FROM tables
LEFT JOIN counted USING (table_name)
