-- uses: own_violations, ingest_events
SELECT * FROM own_violations
UNION ALL
SELECT arrival_no, 'event_id_repeated', event_id
FROM event_feed
WHERE arrival_no NOT IN (SELECT arrival_no FROM own_violations UNION ALL SELECT arrival_no FROM ingest_events)
