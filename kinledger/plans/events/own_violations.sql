-- The constraints that an arrival breaks by itself.
SELECT arrival_no, violation, event_id
FROM (
    SELECT arrival_no, event_id, unnest([
        CASE WHEN event_id IS NULL THEN 'event_id_null' END,
        CASE WHEN event_time IS NULL THEN 'event_time_null' END,
        CASE WHEN user_id IS NULL THEN 'user_id_null' END,
        CASE WHEN event_type IS NULL THEN 'event_type_null' END,
        CASE WHEN NOT regexp_full_match(event_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
            THEN 'event_id_format' END,
        CASE WHEN length(event_type) > 100 THEN 'event_type_length' END,
        CASE WHEN NOT json_valid(props) THEN 'props_json' END
    ]) AS violation
    FROM event_feed
)
WHERE violation IS NOT NULL
