SELECT
    mission_name, target_body, center,
    a.observation_timestamp_utc AS gap_start, b.observation_timestamp_utc AS gap_end, count(*) AS missing_hours
FROM {{hours_inside_steps}}
WHERE seconds > 3600
GROUP BY ALL
