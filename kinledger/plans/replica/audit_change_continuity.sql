-- uses: row_effects, scoped_tables, scoped_changes, replay_changes
WITH judged AS (
    SELECT *, lag(row_data) OVER (PARTITION BY table_name, row_key ORDER BY pos) IS NOT NULL AS existed FROM row_effects
)
SELECT table_name, count(*) FILTER (judged_as = 'Snapshot') AS snapshot_rows, count(DISTINCT lsn) AS applied_changes,
    (SELECT count(*) FROM scoped_changes c WHERE c.table_name = t.table_name) - count(DISTINCT lsn) AS skipped_changes,
    count(*) FILTER (judged_as = 'Insert' AND existed) AS inserts_of_live_keys,
    count(*) FILTER (judged_as = 'Update' AND NOT existed) AS updates_of_absent_keys,
    count(*) FILTER (judged_as = 'Delete' AND NOT existed) AS deletes_of_absent_keys,
    (SELECT count(*) FROM replay_changes r WHERE r.table_name = t.table_name) AS final_rows
FROM scoped_tables t
LEFT JOIN judged USING (table_name)
GROUP BY t.table_name
