SELECT mission_name, target_body, center, series_name, observation_timestamp_utc, point_value
FROM {{current_magnitudes}} UNPIVOT (point_value FOR series_name IN (distance_km, speed_km_s))
WINDOW same_day AS (PARTITION BY mission_name, target_body, center, series_name, {{utc_date(observation_timestamp_utc)}})
QUALIFY 1 IN (
    row_number() OVER (same_day ORDER BY observation_timestamp_utc),
    row_number() OVER (same_day ORDER BY observation_timestamp_utc DESC),
    row_number() OVER (same_day ORDER BY point_value, observation_timestamp_utc),
    row_number() OVER (same_day ORDER BY point_value DESC, observation_timestamp_utc)
)
