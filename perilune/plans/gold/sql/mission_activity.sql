SELECT
    t.mission_name, observation_timestamp_utc, $1 AS window_hours,
    count(event_id) AS event_count,
    count(event_id) FILTER (submission_time <= observation_timestamp_utc) AS known_event_count,
    {{activity_level(true)}} AS activity_level,
    {{activity_level(submission_time <= observation_timestamp_utc)}} AS known_activity_level,
    count(*) FILTER (processed_at > bronze_ingested_at + to_hours(24)) AS late_events
FROM {{mission_times}} t
LEFT JOIN weather_events e ON e.mission_name = t.mission_name
    AND abs(epoch_us(event_time) - epoch_us(observation_timestamp_utc)) <= $1 * 3600000000
GROUP BY ALL
