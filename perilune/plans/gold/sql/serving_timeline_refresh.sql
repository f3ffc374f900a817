SELECT
    mission_name, observation_timestamp_utc, {{utc_date(observation_timestamp_utc)}} AS observation_date,
    CAST(hour(timezone('UTC', observation_timestamp_utc)) AS INTEGER) AS observation_hour_utc,
    * EXCLUDE (mission_name, observation_timestamp_utc),
    list_position(['none', 'low', 'moderate', 'high'], space_weather_activity_level) - 1 AS space_weather_activity_score
FROM {{gold_timeline_rebuild}}
