-- uses: scoped_changes
SELECT table_name, batch_timestamp, change_type, count(*) AS change_count, sum(size)::BIGINT AS payload_bytes,
    count(*) FILTER (commit_ts < batch_timestamp) AS late_count
FROM scoped_changes
GROUP BY ALL
