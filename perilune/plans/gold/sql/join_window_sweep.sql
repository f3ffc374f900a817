SELECT
    mission_name, window_hours,
    count(*) FILTER (activity_level = 'none') AS none_hours,
    count(*) FILTER (activity_level = 'low') AS low_hours,
    count(*) FILTER (activity_level = 'moderate') AS moderate_hours,
    count(*) FILTER (activity_level = 'high') AS high_hours,
    CAST(sum(event_count) AS BIGINT) AS event_matches
FROM (
    FROM {{mission_activity(1)}}
    UNION ALL FROM {{mission_activity(3)}}
    UNION ALL FROM {{mission_activity(6)}}
    UNION ALL FROM {{mission_activity(12)}}
    UNION ALL FROM {{mission_activity(24)}}
)
GROUP BY ALL
