-- uses: column_versions
SELECT table_name, ordinal::INTEGER AS ordinal, c.name AS column_name, c.type AS data_type, c.lsn AS changed_lsn
FROM (SELECT *, generate_subscripts(columns, 1) AS ordinal, unnest(columns) AS c FROM column_versions)
WHERE to_pos = 'open'
