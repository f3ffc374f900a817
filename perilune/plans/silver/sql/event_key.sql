mission_name, event_type, event_id,
CASE WHEN event_id IS NULL THEN
    (event_time, coalesce(class_type, ''), coalesce(location, ''), coalesce(source_location, ''))
END
