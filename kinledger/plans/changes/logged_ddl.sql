-- The DDL events with the position and the time of receipt of their change.
-- uses: logged_changes
WITH fields AS (
    SELECT lsn, pos, received_at, batch_timestamp, try_cast(body ->> 'event_time' AS TIMESTAMP) AS event_time,
        body ->> 'command_tag' AS command_tag, body ->> 'object_type' AS object_type,
        body ->> 'object_identity' AS object_identity, body ->> 'ddl_command' AS ddl_command
    FROM logged_changes
    WHERE table_name = 'public.ddl_history' AND change_type = 'Insert' AND body IS NOT NULL
        AND coalesce(body ->> 'schema_name', '') NOT IN ('pg_catalog', 'information_schema', 'cdc_registry')
)
SELECT *,
    nullif(CASE
        WHEN object_type IN ('table', 'table column') THEN regexp_extract(object_identity, '^[^.]*(\.[^.]*)?')
        WHEN object_type = 'index' THEN regexp_extract(ddl_command, ' [Oo][Nn] ([A-Za-z0-9_.]*)', 1)
    END, '') AS affected_table
FROM fields
