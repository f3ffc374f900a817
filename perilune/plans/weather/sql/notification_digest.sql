SELECT
    mission_name, {{json_string(message -> 'messageID')}} AS message_id,
    min({{time_text(message ->> 'messageIssueTime')}}) AS issued_at,
    count(DISTINCT nullif(event_id, '')) AS event_count,
    string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS event_types_csv,
    min(event_time) AS first_event_time
FROM (SELECT *, unnest(json_extract({{valid_json(sent_notifications_json)}}, '$[*]')) AS message FROM weather_events)
WHERE message_id <> ''
GROUP BY ALL
