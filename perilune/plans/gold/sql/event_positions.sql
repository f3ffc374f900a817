SELECT
    e.mission_name, event_type, event_id, event_time, observation_timestamp_utc, x_km, y_km, z_km,
    sqrt(x_km * x_km + y_km * y_km + z_km * z_km) AS earth_moon_distance_km
FROM (SELECT *, row_number() OVER () AS event_row FROM weather_events WHERE event_time IS NOT NULL) e
LEFT JOIN (FROM {{vectors_latest}} WHERE target_body = 'moon' AND center = 'earth') v
    ON v.mission_name = e.mission_name
    AND abs(epoch_us(event_time) - epoch_us(observation_timestamp_utc)) <= 6 * 3600000000
QUALIFY row_number() OVER (
    PARTITION BY event_row
    ORDER BY abs(epoch_us(event_time) - epoch_us(observation_timestamp_utc)), observation_timestamp_utc
) = 1
