-- uses: pair_factors, estimate_match_prior
WITH pairs AS (
    SELECT unique_id_l, unique_id_r, match_key, list(factor ORDER BY step_no) AS factors,
        product(factor) * (SELECT prior / (1 - prior) FROM estimate_match_prior WHERE prior > 0 AND prior < 1) AS odds
    FROM pair_factors
    GROUP BY unique_id_l, unique_id_r, match_key
)
SELECT unique_id_l, unique_id_r, match_key, factors[1] AS factor_first_name, factors[2] AS factor_surname,
    factors[3] AS factor_dob, factors[4] AS factor_city, factors[5] AS factor_email,
    log2(odds) AS match_weight, odds / (1 + odds) AS match_probability
FROM pairs
WHERE log2(odds) >= -10
