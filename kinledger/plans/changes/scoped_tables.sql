-- The catalog rows of the exported tables.
SELECT *
FROM source_tables
WHERE schema_name IN ('public', 'analytics') AND len(primary_keys) > 0 AND table_name <> 'public.ddl_history'
