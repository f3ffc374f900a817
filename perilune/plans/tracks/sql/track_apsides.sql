WITH neighbours AS (
    SELECT *, lag(point) OVER track AS a, lead(point) OVER track AS b
    FROM {{current_magnitudes}} point
    WINDOW track AS (PARTITION BY mission_name, target_body, center ORDER BY observation_timestamp_utc)
)
SELECT
    mission_name, target_body, center, observation_timestamp_utc,
    CASE
        WHEN distance_km < least(a.distance_km, b.distance_km) THEN 'nearest'
        WHEN distance_km > greatest(a.distance_km, b.distance_km) THEN 'farthest'
    END AS apsis,
    distance_km, speed_km_s,
    (epoch_us(observation_timestamp_utc) - lag(epoch_us(observation_timestamp_utc)) OVER (
        PARTITION BY mission_name, target_body, center, apsis ORDER BY observation_timestamp_utc
    )) / 3600e6 AS hours_since_previous
FROM neighbours
WHERE apsis IS NOT NULL
    AND a.observation_timestamp_utc >= observation_timestamp_utc - to_hours(1)
    AND b.observation_timestamp_utc <= observation_timestamp_utc + to_hours(1)
