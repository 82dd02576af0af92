-- uses: person_blocks
SELECT match_key,
    (row_number() OVER (PARTITION BY match_key ORDER BY record_count DESC, value_1, value_2))::INTEGER AS block_rank,
    value_1, value_2, record_count, pair_count
FROM person_blocks
QUALIFY block_rank <= 10
