-- uses: ingest_events
SELECT event_time::DATE AS event_date, event_type, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (received_at::DATE > event_time::DATE) AS late_count
FROM ingest_events
GROUP BY ALL
