-- uses: master_person_records, cluster_scored_pairs, ingest_events
WITH owned AS (
    SELECT cluster_id AS master_id, ingest_events.* FROM ingest_events JOIN cluster_scored_pairs ON unique_id = user_id
)
SELECT master_id, first_name, surname, city, email, record_count,
    count(event_id) AS event_count, count(DISTINCT event_time::DATE) AS active_days,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time,
    first(event_type ORDER BY event_time DESC, arrival_no DESC) AS last_event_type
FROM master_person_records
LEFT JOIN owned USING (master_id)
GROUP BY ALL
