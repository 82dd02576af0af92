-- The changes and DDL events of the exported tables, by the type of file that takes them.
-- uses: changes_with_mode, logged_ddl, scoped_tables
SELECT table_name, batch_timestamp, 'streaming' AS file_type, lsn, pos, current_mode FROM changes_with_mode
UNION ALL
SELECT table_name, batch_timestamp, 'ddl', lsn, pos, NULL FROM logged_ddl
    JOIN scoped_tables ON table_name = affected_table
