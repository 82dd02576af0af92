SELECT table_name,
    CASE
        WHEN table_name = 'public.ddl_history' THEN 'ddl_history'
        WHEN schema_name IS NULL THEN 'unknown_table'
        WHEN schema_name NOT IN ('public', 'analytics') THEN 'other_schema'
        WHEN len(primary_keys) = 0 THEN 'no_primary_key'
        ELSE 'in_scope'
    END AS verdict,
    count(DISTINCT lsn) AS change_count
FROM source_tables
FULL JOIN change_log USING (table_name)
GROUP BY ALL
