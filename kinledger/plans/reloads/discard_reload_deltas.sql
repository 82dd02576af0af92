-- uses: changes_with_mode
SELECT table_name, batch_timestamp,
    count(*) FILTER (current_mode = 'streaming') AS streamed_count,
    count(*) FILTER (current_mode = 'reloading') AS discarded_count,
    count(*) FILTER (current_mode = 'pending_reload') AS pending_count,
    arg_max(lsn, pos) FILTER (current_mode = 'streaming') AS end_lsn
FROM changes_with_mode
GROUP BY ALL
