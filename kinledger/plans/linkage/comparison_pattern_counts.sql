-- uses: graded_pairs
SELECT session_no, COLUMNS('^gamma_'), count(*) AS pair_count
FROM (
    SELECT 1 AS session_no, * FROM graded_pairs WHERE gamma_first_name = 3 AND gamma_dob = 5
    UNION ALL SELECT 2, * FROM graded_pairs WHERE gamma_email = 4
)
GROUP BY ALL
