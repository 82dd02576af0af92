-- uses: row_effects
SELECT table_name, row_key, count(row_data) OVER in_order AS version_no, row_data,
    lsn AS from_lsn, lead(lsn) OVER in_order AS to_lsn,
    commit_ts AS valid_from, lead(commit_ts) OVER in_order AS valid_to
FROM row_effects
WINDOW in_order AS (PARTITION BY table_name, row_key ORDER BY pos)
QUALIFY row_data IS NOT NULL
