-- uses: exportable_items
SELECT DISTINCT table_name, batch_timestamp, file_type,
    table_name || strftime(batch_timestamp, '/%Y-%m-%dT%H-%M-%S') AS folder,
    if(file_type = 'ddl', 0, count(*) FILTER (file_type = 'streaming') OVER batch) AS row_count,
    arg_max(lsn, pos) OVER batch AS end_lsn,
    bool_or(file_type = 'ddl') OVER batch AS has_ddl
FROM exportable_items
WINDOW batch AS (PARTITION BY table_name, batch_timestamp)
