-- Each change once. pos is its LSN as text that sorts by value; body and old_body are its complete JSON objects.
SELECT *,
    lpad(split_part(lsn, '/', 1), 8, '0') || lpad(split_part(lsn, '/', 2), 8, '0') AS pos,
    time_bucket(INTERVAL 5 MINUTES, received_at) AS batch_timestamp,
    strlen(row_data) + coalesce(strlen(old_data), 0) AS size,
    CASE WHEN json_valid(row_data) AND regexp_matches(row_data, '^\s*\{') THEN row_data END AS body,
    CASE WHEN json_valid(old_data) AND regexp_matches(old_data, '^\s*\{') THEN old_data END AS old_body
FROM (SELECT DISTINCT * FROM change_log)
