SELECT
    CASE grouping(mission_name, observation_month, observation_date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'mission' ELSE 'all'
    END AS grain,
    mission_name, observation_month, observation_date,
    count(*) FILTER (activity_level = 'none') AS none_hours,
    count(*) FILTER (activity_level = 'low') AS low_hours,
    count(*) FILTER (activity_level = 'moderate') AS moderate_hours,
    count(*) FILTER (activity_level = 'high') AS high_hours,
    avg(list_position(['none', 'low', 'moderate', 'high'], activity_level) - 1) AS mean_score
FROM (
    SELECT
        *,
        {{utc_month(observation_timestamp_utc)}} AS observation_month,
        {{utc_date(observation_timestamp_utc)}} AS observation_date
    FROM {{mission_activity(6)}}
)
GROUP BY ROLLUP (mission_name, observation_month, observation_date)
HAVING count(*) > 0
