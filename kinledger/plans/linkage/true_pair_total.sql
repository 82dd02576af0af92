-- The number of pairs of records with the same label.
SELECT count(*) AS true_pairs
FROM person_records l JOIN person_records r USING (cluster_label)
WHERE l.unique_id < r.unique_id
