-- uses: score_candidate_pairs, pair_factors, estimate_match_prior
WITH likely AS (
    SELECT unique_id_l, unique_id_r FROM score_candidate_pairs WHERE match_weight >= 0
), steps AS (
    SELECT unique_id_l, unique_id_r, step_no, comparison AS step_name, gamma, log2(factor) AS contribution
    FROM pair_factors JOIN likely USING (unique_id_l, unique_id_r)
    UNION ALL
    SELECT *, 0, 'prior', NULL,
    (SELECT log2(prior / (1 - prior)) FROM estimate_match_prior WHERE prior > 0 AND prior < 1)
    FROM likely
)
SELECT *, sum(contribution) OVER (PARTITION BY unique_id_l, unique_id_r ORDER BY step_no) AS running_weight
FROM steps
