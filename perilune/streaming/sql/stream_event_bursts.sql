WITH steps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY mission_name ORDER BY event_time) + to_hours(6) AS opens
    FROM weather_events
    WHERE event_time IS NOT NULL
)
SELECT
    mission_name, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS reports,
    count(*) FILTER (event_type = 'FLR') AS flare_reports,
    count(*) FILTER (starts_with(class_type, 'X')) > 0 AS has_x_class
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mission_name ORDER BY event_time) AS burst FROM steps)
GROUP BY mission_name, burst
