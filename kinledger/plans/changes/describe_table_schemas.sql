-- uses: scoped_tables
WITH described AS (
    SELECT *, generate_subscripts(column_defs, 1)::INTEGER AS ordinal, unnest(column_defs, recursive := true)
    FROM scoped_tables
)
SELECT table_name, ordinal, column_name, data_type, max_length, is_nullable, is_unique, default_expr,
    list_contains(primary_keys, column_name) AS is_primary_key,
    len([i FOR i IN index_defs IF list_contains(i.column_names, column_name)])::INTEGER AS index_count,
    (SELECT count(*) FROM source_rows WHERE source_rows.table_name = described.table_name) AS row_count
FROM described
