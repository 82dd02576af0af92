-- The changes of the exported tables, each with the mode that it meets.
-- uses: scoped_changes, mode_spans
SELECT scoped_changes.*, current_mode
FROM scoped_changes
JOIN mode_spans USING (table_name)
WHERE pos > from_pos AND pos <= to_pos
