SELECT
    CAST(row_number() OVER (
        ORDER BY observation_timestamp_utc, mission_name, target_body, center,
            x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s
    ) AS INTEGER) AS place,
    mission_name, target_body, mission_elapsed_hours, observation_timestamp_utc, earth_moon_distance_km,
    moon_speed_km_s, nearby_space_weather_event_count, nearby_event_types_csv, space_weather_activity_level
FROM {{gold_timeline_rebuild}}
QUALIFY place <= 50
