-- uses: row_effects, column_versions
WITH live AS (
    SELECT * FROM row_effects
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY pos DESC) = 1 AND row_data IS NOT NULL
), column_spans AS (
    SELECT table_name, from_pos, to_pos, unnest(columns, recursive := true) FROM column_versions
), written AS (
    SELECT table_name, row_key, id, json_extract_string(row_data, '$."' || name || '"') AS cell_value
    FROM live JOIN column_spans USING (table_name)
    WHERE pos >= from_pos AND pos < to_pos
)
SELECT table_name, row_key, name AS column_name, cell_value
FROM live
JOIN (FROM column_spans WHERE to_pos = 'open') USING (table_name)
LEFT JOIN written USING (table_name, row_key, id)
