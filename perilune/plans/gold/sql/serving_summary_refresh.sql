SELECT
    mission_name, observation_date, space_weather_activity_level, count(*) AS timeline_hours,
    CAST(sum(nearby_space_weather_event_count) AS BIGINT) AS nearby_space_weather_event_count,
    avg(earth_moon_distance_km) AS avg_earth_moon_distance_km,
    min(earth_moon_distance_km) AS min_earth_moon_distance_km,
    max(earth_moon_distance_km) AS max_earth_moon_distance_km,
    avg(moon_speed_km_s) AS avg_moon_speed_km_s,
    max(space_weather_activity_score) AS max_space_weather_activity_score
FROM {{serving_timeline_refresh}}
GROUP BY ALL
