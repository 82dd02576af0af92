-- uses: cleaned_persons
SELECT column_name, term, count(*) AS record_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS frequency
FROM (
    SELECT unnest(['first_name', 'surname', 'city']) AS column_name, unnest([first_name, surname, city]) AS term
    FROM cleaned_persons
)
WHERE term IS NOT NULL
GROUP BY column_name, term
