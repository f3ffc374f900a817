SELECT
    mission_name, join_window_hours, count(*) AS hourly_rows,
    CAST(sum(nearby_space_weather_event_count) AS BIGINT) AS nearby_events,
    count(*) FILTER (has_nearby_x_class_flare) AS x_class_rows
FROM (
    FROM {{hourly_rows(6)}} WHERE mission_name <> 'lunar_survey'
    UNION ALL
    FROM {{hourly_rows(12)}} WHERE mission_name = 'lunar_survey'
)
GROUP BY ALL
