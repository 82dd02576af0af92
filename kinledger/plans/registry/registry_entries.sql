-- The file registry with each path counted by its latest row.
-- uses: registry_rows
SELECT * FROM registry_rows QUALIFY file_id = max(file_id) OVER (PARTITION BY file_path)
