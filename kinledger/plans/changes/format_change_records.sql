-- uses: scoped_changes, column_versions
WITH decoded AS (
    SELECT *, [c.name FOR c IN columns] AS names,
    [json_extract_string(body, '$."' || c.name || '"') FOR c IN columns] AS cells
    FROM scoped_changes
    JOIN column_versions USING (table_name)
    WHERE body IS NOT NULL AND pos > from_pos AND pos <= to_pos
)
SELECT lsn, table_name, batch_timestamp, array_to_string(['_lsn', '_op', '_commit_ts'] || names, ',') AS header,
    array_to_string([lsn, change_type, strftime(commit_ts, '%Y-%m-%dT%H:%M:%S.%f')] || [
        CASE WHEN v = '' OR regexp_matches(v, '[",\r\n]') THEN '"' || replace(v, '"', '""') || '"'
            ELSE coalesce(v, '') END
        FOR v IN cells
    ], ',') AS csv_record
FROM decoded
