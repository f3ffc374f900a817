SELECT
    observation_timestamp_utc, target_body, center, x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s, v.mission_name,
    count(event_id) AS nearby_space_weather_event_count,
    count(*) FILTER (event_type = 'FLR') AS nearby_flare_event_count,
    count(*) FILTER (event_type = 'IPS') AS nearby_ips_event_count,
    coalesce(string_agg(DISTINCT event_type, ',' ORDER BY event_type), '') AS nearby_event_types_csv,
    coalesce(string_agg(DISTINCT class_type, ',' ORDER BY class_type), '') AS nearby_flare_classes_csv,
    count(*) FILTER (starts_with(class_type, 'M')) > 0 AS has_nearby_m_class_flare,
    count(*) FILTER (starts_with(class_type, 'X')) > 0 AS has_nearby_x_class_flare,
    $1 AS join_window_hours
FROM ephemeris_vectors v
LEFT JOIN weather_events
    ON event_time >= observation_timestamp_utc - to_hours($1) AND event_time <= observation_timestamp_utc + to_hours($1)
GROUP BY ALL
