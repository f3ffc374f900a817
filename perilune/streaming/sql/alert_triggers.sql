SELECT v.*, event_time AS flare_time, class_type AS flare_class
FROM (SELECT DISTINCT mission_name, target_body, center, observation_timestamp_utc FROM ephemeris_vectors) v
JOIN weather_events USING (mission_name)
WHERE starts_with(class_type, 'X') AND abs(epoch_us(event_time) - epoch_us(observation_timestamp_utc)) <= 6 * 3600000000
