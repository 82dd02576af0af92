-- uses: score_candidate_pairs
SELECT unique_id_l, unique_id_r, match_probability, l.first_name AS first_name_l, r.first_name AS first_name_r,
    l.surname AS surname_l, r.surname AS surname_r, l.email AS email_l, r.email AS email_r
FROM score_candidate_pairs
JOIN person_records l ON l.unique_id = unique_id_l
JOIN person_records r ON r.unique_id = unique_id_r
WHERE match_probability > 0.9
