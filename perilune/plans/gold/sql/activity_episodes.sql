WITH steps AS (
    SELECT
        *,
        lag(activity_level) OVER in_order AS level_before,
        lag(observation_timestamp_utc) OVER in_order AS time_before
    FROM {{mission_activity(6)}}
    WINDOW in_order AS (PARTITION BY mission_name ORDER BY observation_timestamp_utc)
), numbered AS (
    SELECT *, count(*) FILTER (activity_level <> level_before OR observation_timestamp_utc > time_before + to_hours(1))
        OVER (PARTITION BY mission_name ORDER BY observation_timestamp_utc) AS episode
    FROM steps
)
SELECT
    mission_name, min(observation_timestamp_utc) AS started_at, max(observation_timestamp_utc) AS ended_at,
    activity_level, count(*) AS observations, first(level_before ORDER BY observation_timestamp_utc) AS previous_level
FROM numbered
GROUP BY mission_name, episode, activity_level
