-- Each exported table's columns above position from_pos and up to to_pos. A column's id stays through renames.
-- uses: logged_ddl, scoped_tables
WITH RECURSIVE commands AS (
    SELECT affected_table AS table_name, lsn, pos,
        trim(regexp_replace(regexp_replace(lower(ddl_command), ';\s*$', ''), '\s+', ' ', 'g'), ' ') AS command
    FROM logged_ddl
), steps AS (
    SELECT table_name, lsn, pos, row_number() OVER (PARTITION BY table_name ORDER BY pos) AS step,
        split_part(command, ' ', 4) AS verb, split_part(command, ' ', 6) AS target, split_part(command, ' ', -1) AS word
    FROM commands
    WHERE regexp_full_match(command,
        'alter table \S+ (add column \w+ \w+|drop column \w+|rename column \w+ to \w+|alter column \w+ type \w+)')
), versions (table_name, step, from_pos, columns) AS (
    SELECT table_name, 0::BIGINT, '',
        [{id: c.column_name, name: c.column_name, type: c.data_type, lsn: NULL::VARCHAR} FOR c IN column_defs]
    FROM scoped_tables
    UNION ALL
    SELECT table_name, step, pos,
        CASE
            WHEN verb = 'add' AND NOT list_contains(names, target)
                THEN list_append(columns, {id: lsn, name: target, type: word, lsn: lsn})
            WHEN verb = 'drop' THEN [c FOR c IN columns IF c.name <> target]
            WHEN verb = 'rename' AND NOT list_contains(names, word)
                THEN [if(c.name = target, {id: c.id, name: word, type: c.type, lsn: lsn}, c) FOR c IN columns]
            WHEN verb = 'alter'
                THEN [if(c.name = target, {id: c.id, name: c.name, type: word, lsn: lsn}, c) FOR c IN columns]
            ELSE columns
        END
    FROM (
        SELECT steps.*, columns, [c.name FOR c IN columns] AS names
        FROM versions JOIN steps ON steps.table_name = versions.table_name AND steps.step = versions.step + 1
    )
)
SELECT table_name, from_pos, lead(from_pos, 1, 'open') OVER (PARTITION BY table_name ORDER BY step) AS to_pos, columns
FROM versions
