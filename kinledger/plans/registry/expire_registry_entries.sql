SELECT * FROM file_log WHERE created_at IS NULL OR created_at >= TIMESTAMP '2025-03-04 12:00:00'
