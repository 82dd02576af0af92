-- uses: logged_ddl
SELECT lsn, batch_timestamp, event_time, command_tag, object_type, object_identity, affected_table, ddl_command
FROM logged_ddl
