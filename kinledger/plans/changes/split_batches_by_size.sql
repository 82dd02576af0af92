-- uses: scoped_changes
WITH RECURSIVE numbered AS (
    SELECT batch_timestamp, lsn, row_number() OVER in_order AS row_no,
    (sum(size) OVER in_order)::BIGINT AS bytes_so_far, size
    FROM scoped_changes
    WINDOW in_order AS (PARTITION BY batch_timestamp ORDER BY pos)
), pieces AS (
    SELECT unnest(['default', 'small']) AS setting, unnest([1000000, 40]) AS max_rows,
        unnest([524288000, 4000]) AS max_bytes, batch_timestamp, 0 AS piece_no, 0::BIGINT AS rows_done,
        0::BIGINT AS bytes_done, 0::BIGINT AS row_count, 0::BIGINT AS payload_bytes, '' AS first_lsn, '' AS end_lsn
    FROM (SELECT DISTINCT batch_timestamp FROM numbered)
    UNION ALL
    SELECT setting, max_rows, max_bytes, batch_timestamp, piece_no + 1, max(row_no), max(bytes_so_far), count(*),
        sum(size), arg_min(lsn, row_no), arg_max(lsn, row_no)
    FROM pieces
    JOIN numbered USING (batch_timestamp)
    WHERE row_no > rows_done AND row_no <= rows_done + max_rows AND bytes_so_far - size < bytes_done + max_bytes
    GROUP BY ALL
)
SELECT setting, batch_timestamp, piece_no, row_count, payload_bytes, first_lsn, end_lsn,
    CASE WHEN row_count = max_rows THEN 'rows' WHEN payload_bytes >= max_bytes THEN 'bytes' ELSE 'time' END AS closed_by
FROM pieces
WHERE piece_no > 0
