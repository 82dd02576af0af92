-- Each record's cluster and number of links at the three compared thresholds.
-- uses: score_candidate_pairs
WITH RECURSIVE links AS (
    SELECT threshold_pct, unnest([unique_id_l, unique_id_r]) AS unique_id,
    unnest([unique_id_r, unique_id_l]) AS other_id
    FROM (SELECT *, unnest([95, 90, 80]) AS threshold_pct FROM score_candidate_pairs)
    WHERE match_probability >= threshold_pct / 100
), reach (threshold_pct, unique_id, reached_from) AS (
    SELECT unnest([95, 90, 80]), unique_id, unique_id FROM person_records
    UNION
    SELECT threshold_pct, other_id, reached_from FROM reach JOIN links USING (threshold_pct, unique_id)
    WHERE reached_from < other_id
), degrees AS (
    SELECT threshold_pct, unique_id, count(*) AS link_count FROM links GROUP BY ALL
)
SELECT threshold_pct, unique_id, min(reached_from) AS cluster_id, coalesce(min(link_count), 0) AS link_count
FROM reach
LEFT JOIN degrees USING (threshold_pct, unique_id)
GROUP BY ALL
