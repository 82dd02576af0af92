-- uses: ingest_events, stage_person_records
WITH persons AS (
    SELECT unique_id AS user_id, min(unique_id) OVER (PARTITION BY cluster_label, email) AS person_id
    FROM stage_person_records
)
SELECT event_id, event_time::DATE AS event_date, event_time, event_type, user_id, person_id,
    CASE WHEN json_type(props, '$.channel') = 'VARCHAR' THEN props ->> '$.channel' END AS channel,
    CASE WHEN json_type(props, '$.amount_cents') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(props ->> '$.amount_cents' AS BIGINT) END AS amount_cents
FROM ingest_events
LEFT JOIN persons USING (user_id)
