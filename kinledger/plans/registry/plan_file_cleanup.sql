-- uses: expire_registry_entries
SELECT file_path,
    CASE WHEN is_registered THEN 'expired' WHEN file_path LIKE '%.tmp' THEN 'partial' ELSE 'unregistered' END AS reason,
    octet_length(file_bytes) AS size_bytes
FROM (SELECT *, file_path IN (SELECT file_path FROM file_log) AS is_registered FROM stored_files)
ANTI JOIN expire_registry_entries USING (file_path)
WHERE is_registered OR modified_at < TIMESTAMP '2025-03-11 11:00:00'
