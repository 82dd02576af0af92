-- uses: score_candidate_pairs
SELECT weight_bin, count(*) AS pair_count, count(*) / sum(count(*)) OVER () AS pair_share,
    (sum(count(*)) OVER (ORDER BY weight_bin DESC))::BIGINT AS pairs_at_or_above
FROM (SELECT floor(match_weight)::INTEGER AS weight_bin FROM score_candidate_pairs)
GROUP BY weight_bin
