-- uses: scoped_tables, registered_reach
WITH decided AS (
    SELECT *,
        CASE
            WHEN startup_mode = 'STREAMING_ONLY' OR (startup_mode = 'AUTO' AND current_mode = 'streaming') THEN 'stream'
            WHEN startup_mode = 'AUTO' AND current_mode = 'reloading' THEN 'recover'
            ELSE 'reload'
        END AS next_action
    FROM (SELECT *, unnest(['AUTO', 'FORCE_RELOAD', 'STREAMING_ONLY']) AS startup_mode FROM scoped_tables)
    LEFT JOIN table_state USING (table_name)
    LEFT JOIN (FROM registered_reach WHERE file_type = 'streaming') USING (table_name)
)
SELECT startup_mode, table_name, next_action, CASE WHEN next_action = 'stream' THEN reached_lsn END AS after_lsn,
    CASE WHEN next_action = 'reload' THEN
        (row_number() OVER (PARTITION BY startup_mode, next_action ORDER BY size_bytes NULLS LAST, table_name))::INTEGER
    END AS reload_order
FROM decided
