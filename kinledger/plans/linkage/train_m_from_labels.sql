-- uses: graded_pairs
WITH reached AS (
    SELECT unnest(['first_name', 'surname', 'dob', 'city', 'email']) AS comparison,
        unnest([gamma_first_name, gamma_surname, gamma_dob, gamma_city, gamma_email]) AS gamma
    FROM graded_pairs
    WHERE l.cluster_label = r.cluster_label
)
SELECT comparison, gamma, count(reached.gamma) AS pair_count,
    pair_count / nullif(sum(pair_count) OVER (PARTITION BY comparison), 0) AS m_prob
FROM link_model
LEFT JOIN reached USING (comparison, gamma)
GROUP BY comparison, gamma
