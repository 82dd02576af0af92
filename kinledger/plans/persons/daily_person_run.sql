-- uses: stage_person_records, build_person_dimension
WITH layers AS (
    SELECT 'raw' AS layer, count(*) AS row_count FROM person_records
    UNION ALL SELECT 'staging', count(*) FROM stage_person_records
    UNION ALL SELECT 'analytics', count(*) FROM build_person_dimension
)
SELECT *,
    CASE WHEN max(row_count) OVER () = 0 THEN 'no_data' WHEN min(row_count) OVER () > 0 THEN 'success' ELSE 'failed' END
        AS status
FROM layers
