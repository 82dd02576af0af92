-- What the snapshot and each usable change do to a key: set it to row_data, or remove it if that is null.
-- judged_as is the change's type, on the effect whose key the change has an expectation about.
-- uses: scoped_changes, scoped_tables
WITH all_rows AS (
    SELECT table_name, lsn, pos, commit_ts, change_type, body, old_body, primary_keys FROM scoped_changes
    UNION ALL
    SELECT DISTINCT table_name, NULL, '', NULL, 'Snapshot', row_data, NULL, primary_keys
    FROM source_rows JOIN scoped_tables USING (table_name)
), parts AS (
    SELECT *,
        [json_extract_string(body, '$."' || k || '"') FOR k IN primary_keys] AS new_parts,
        [json_extract_string(old_body, '$."' || k || '"') FOR k IN primary_keys] AS old_parts
    FROM all_rows
), keyed AS (
    SELECT *, array_to_string(new_parts, '|') AS row_key,
        CASE WHEN change_type = 'Update' AND list_count(old_parts) = len(old_parts)
            THEN nullif(array_to_string(old_parts, '|'), array_to_string(new_parts, '|')) END AS left_key
    FROM parts
    WHERE list_count(new_parts) = len(new_parts)
)
SELECT table_name, row_key, CASE WHEN change_type <> 'Delete' THEN body END AS row_data, lsn, pos, commit_ts,
    CASE WHEN left_key IS NULL THEN change_type END AS judged_as
FROM keyed
UNION ALL
SELECT table_name, left_key, NULL, lsn, pos, commit_ts, change_type FROM keyed WHERE left_key IS NOT NULL
