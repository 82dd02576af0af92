-- The table state with last_pos, the last streamed LSN as text that sorts by value.
SELECT *,
    CASE WHEN last_streaming_lsn IS NOT NULL THEN
        lpad(split_part(last_streaming_lsn, '/', 1), 8, '0') || lpad(split_part(last_streaming_lsn, '/', 2), 8, '0')
    END AS last_pos
FROM table_state
