-- uses: logged_ddl, scoped_tables
SELECT table_name, batch_timestamp, count(*) AS ddl_count,
    concat_ws(chr(10), '-- ddl.txt', '-- Batch: ' || strftime(batch_timestamp, '%Y-%m-%dT%H:%M:%S'),
        '-- Table: ' || table_name, '',
        string_agg(
            concat('-- [', strftime(event_time, '%Y-%m-%d %H:%M:%S'), '] ', command_tag, chr(10), ddl_command, chr(10)),
            chr(10) ORDER BY pos
        ),
        '-- End of DDL for batch', '') AS file_text
FROM logged_ddl
JOIN scoped_tables ON table_name = affected_table
GROUP BY table_name, batch_timestamp
