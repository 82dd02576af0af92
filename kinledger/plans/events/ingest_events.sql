-- uses: own_violations
SELECT lower(event_id) AS event_id, event_time, user_id, event_type, props, arrival_no, received_at
FROM event_feed
ANTI JOIN own_violations USING (arrival_no)
QUALIFY row_number() OVER (PARTITION BY lower(event_id) ORDER BY arrival_no) = 1
