SELECT
    mission_name, {{utc_date(observation_timestamp_utc)}} AS observation_date,
    count(*) FILTER (activity_level = 'none') AS none_hours,
    count(*) FILTER (activity_level = 'low') AS low_hours,
    count(*) FILTER (activity_level = 'moderate') AS moderate_hours,
    count(*) FILTER (activity_level = 'high') AS high_hours,
    bool_or(late_events > 0) AS refreshed
FROM {{mission_activity(6)}}
GROUP BY ALL
