-- All rows of the file registry, with end_pos, their LSN as text that sorts by value.
SELECT *, lpad(split_part(end_lsn, '/', 1), 8, '0') || lpad(split_part(end_lsn, '/', 2), 8, '0') AS end_pos
FROM file_log
