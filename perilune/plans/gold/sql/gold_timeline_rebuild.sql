SELECT
    mission_name, observation_timestamp_utc, (second - min(second) OVER ()) // 3600 AS mission_elapsed_hours,
    target_body, center,
    list_distance([x_km, y_km, z_km], [0, 0, 0]) AS earth_moon_distance_km,
    list_distance([vx_km_s, vy_km_s, vz_km_s], [0, 0, 0]) AS moon_speed_km_s,
    x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s, nearby_space_weather_event_count,
    nearby_event_types_csv, nearby_flare_classes_csv, has_nearby_m_class_flare, has_nearby_x_class_flare,
    ['none', 'low', 'moderate', 'high'][1 + greatest(
        if(has_nearby_x_class_flare, 3, 0),
        if(has_nearby_m_class_flare OR nearby_space_weather_event_count >= 3, 2, 0),
        sign(nearby_space_weather_event_count)
    )] AS space_weather_activity_level
FROM (SELECT *, CAST(floor(epoch(observation_timestamp_utc)) AS BIGINT) AS second FROM {{hourly_rows(6)}})
