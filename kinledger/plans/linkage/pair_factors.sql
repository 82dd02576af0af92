-- Each comparison's gamma and factor for each candidate pair.
-- uses: graded_pairs, block_candidate_pairs, term_frequencies
WITH steps AS (
    SELECT unique_id_l, unique_id_r, match_key, unnest([1, 2, 3, 4, 5]) AS step_no,
        unnest(['first_name', 'surname', 'dob', 'city', 'email']) AS comparison,
        unnest([gamma_first_name, gamma_surname, gamma_dob, gamma_city, gamma_email]) AS gamma,
        unnest([l.first_name, l.surname, NULL, l.city, NULL]) AS term_l,
        unnest([r.first_name, r.surname, NULL, r.city, NULL]) AS term_r
    FROM graded_pairs
    JOIN block_candidate_pairs USING (unique_id_l, unique_id_r)
)
SELECT unique_id_l, unique_id_r, match_key, step_no, comparison, gamma,
    coalesce(m_prob / coalesce(frequency, u_prob), 1) AS factor
FROM steps
LEFT JOIN link_model USING (comparison, gamma)
LEFT JOIN term_frequencies ON column_name = comparison AND term = term_l AND term = term_r
