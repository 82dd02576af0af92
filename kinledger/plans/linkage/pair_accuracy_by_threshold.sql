-- uses: score_candidate_pairs, true_pair_total
WITH judged AS (
    SELECT match_probability, l.cluster_label = r.cluster_label AS is_true
    FROM score_candidate_pairs
    JOIN person_records l ON l.unique_id = unique_id_l
    JOIN person_records r ON r.unique_id = unique_id_r
), counted AS (
    SELECT per_cent::INTEGER AS threshold_pct,
        count(*) FILTER (is_true) AS true_positives, count(*) FILTER (NOT is_true) AS false_positives
    FROM range(5, 100, 5) AS thresholds (per_cent)
    LEFT JOIN judged ON match_probability >= per_cent / 100
    GROUP BY per_cent
)
SELECT *, (FROM true_pair_total) - true_positives AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS pair_precision,
    true_positives / nullif((FROM true_pair_total), 0) AS pair_recall
FROM counted
