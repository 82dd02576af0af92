-- uses: graded_pairs, block_candidate_pairs
SELECT * EXCLUDE (l, r)
FROM graded_pairs
SEMI JOIN block_candidate_pairs USING (unique_id_l, unique_id_r)
