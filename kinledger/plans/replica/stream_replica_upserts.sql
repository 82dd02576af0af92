-- uses: row_effects
SELECT table_name, row_key, row_data IS NULL AS is_deleted, row_data, lsn AS last_lsn
FROM row_effects
QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY pos DESC) = 1
