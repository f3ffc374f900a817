SELECT
    t.mission_name, observation_timestamp_utc,
    event_time AS flare_time, class_type AS flare_class, event_id AS flare_id,
    (epoch_us(observation_timestamp_utc) - epoch_us(event_time)) // 60000000 AS minutes_since
FROM {{mission_times}} t
LEFT JOIN (FROM weather_events WHERE event_type = 'FLR' AND left(class_type, 1) IN ('M', 'X')) f
    ON f.mission_name = t.mission_name AND event_time <= observation_timestamp_utc
QUALIFY row_number() OVER (
    PARTITION BY t.mission_name, observation_timestamp_utc
    ORDER BY event_time DESC, class_type DESC, event_id DESC NULLS LAST
) = 1
