SELECT mission_name, event_id, min(event_type) AS event_type, min(event_time) AS event_time
FROM weather_events
WHERE event_id <> ''
GROUP BY ALL
