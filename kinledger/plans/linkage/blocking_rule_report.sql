-- uses: person_blocks, block_candidate_pairs, true_pair_total
WITH blocks AS (
    SELECT match_key, count(*) AS block_count, max(record_count) AS largest_block, sum(pair_count) AS pair_count
    FROM person_blocks GROUP BY match_key
), added AS (
    SELECT match_key, count(*) AS pairs, count(*) FILTER (l.cluster_label = r.cluster_label) AS true_pairs
    FROM block_candidate_pairs
    JOIN person_records l ON l.unique_id = unique_id_l
    JOIN person_records r ON r.unique_id = unique_id_r
    GROUP BY match_key
)
SELECT match_key::INTEGER AS match_key, coalesce(block_count, 0) AS block_count,
    coalesce(largest_block, 0) AS largest_block, coalesce(pair_count, 0)::BIGINT AS pair_count,
    coalesce(pairs, 0) AS new_pairs, coalesce(true_pairs, 0) AS new_true_pairs,
    sum(new_true_pairs) OVER (ORDER BY match_key) / nullif((FROM true_pair_total), 0) AS cumulative_recall
FROM range(4) AS rules (match_key)
LEFT JOIN blocks USING (match_key)
LEFT JOIN added USING (match_key)
