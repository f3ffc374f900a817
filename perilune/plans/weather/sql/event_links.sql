SELECT DISTINCT mission_name, event_id, {{json_string(target)}} AS linked_id
FROM (
    SELECT *, unnest(json_extract({{valid_json(linked_events_json)}}, '$[*].activityID')) AS target FROM weather_events
)
WHERE event_id <> '' AND linked_id <> '' AND linked_id <> event_id
