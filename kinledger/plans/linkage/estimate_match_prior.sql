-- uses: block_candidate_pairs
SELECT *, rule_pairs / 0.7::DOUBLE / nullif(record_count * (record_count - 1) / 2, 0) AS prior
FROM (
    SELECT (SELECT count(*) FROM person_records) AS record_count, count(*) AS rule_pairs
    FROM block_candidate_pairs
    WHERE match_key = 0
)
