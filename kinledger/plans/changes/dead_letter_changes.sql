-- uses: scoped_changes, row_effects
SELECT lsn, table_name, change_type, if(body IS NULL, 'bad_json', 'missing_key') AS reason, row_data, old_data
FROM scoped_changes
ANTI JOIN row_effects USING (lsn)
UNION
SELECT lsn, table_name, change_type, 'unknown_table', row_data, old_data
FROM change_log
ANTI JOIN source_tables USING (table_name)
