SELECT
    mission_name, target_body, center, observation_timestamp_utc,
    (second - min(second) OVER (PARTITION BY mission_name)) // 3600 AS mission_elapsed_hours,
    distance_km, speed_km_s, event_count AS nearby_event_count, activity_level
FROM (SELECT *, CAST(floor(epoch(observation_timestamp_utc)) AS BIGINT) AS second FROM {{current_magnitudes}})
JOIN {{mission_activity(6)}} USING (mission_name, observation_timestamp_utc)
