-- The changes of the exported tables.
-- uses: logged_changes, scoped_tables
SELECT logged_changes.*, primary_keys FROM logged_changes JOIN scoped_tables USING (table_name)
