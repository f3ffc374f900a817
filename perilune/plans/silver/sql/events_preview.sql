SELECT
    CAST(row_number() OVER (
        ORDER BY event_time NULLS FIRST, event_type, event_id NULLS FIRST, mission_name, processed_at,
            class_type NULLS FIRST, location NULLS FIRST, source_location NULLS FIRST, active_region_number NULLS FIRST
    ) AS INTEGER) AS place,
    event_type, event_id, event_time, class_type, location, source_location, active_region_number,
    mission_name, processed_at
FROM weather_events
QUALIFY place <= 50
