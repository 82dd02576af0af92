-- The reload markers with their positions.
-- uses: logged_ddl
WITH comments AS (
    SELECT *, regexp_extract(ddl_command, '(?s)''CDC_RELOAD:(.*)''', 1) AS remark,
        CASE WHEN json_valid(remark) THEN remark END AS payload
    FROM logged_ddl
    WHERE object_identity IS NOT NULL
)
SELECT lsn, pos, received_at, object_identity AS table_name, payload ->> '$.action' AS marker_action,
    payload ->> '$.export_id' AS export_id,
    CASE WHEN json_type(payload, '$.rows_exported') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(payload ->> '$.rows_exported' AS BIGINT) END AS rows_exported
FROM comments
WHERE marker_action IN ('EXPORT_START', 'EXPORT_END') AND json_type(payload, '$.export_id') = 'VARCHAR'
