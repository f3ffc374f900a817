WITH reports AS (
    SELECT
        mission_name, event_id, event_time, event_type,
        translate(
            trim(concat(COLUMNS('^(class_type|location|source_location)$')), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS '\1'
    FROM weather_events
    WHERE event_time IS NOT NULL
), steps AS (
    SELECT *, event_time > lag(event_time) OVER alike + to_minutes(20) AS opens
    FROM reports
    WINDOW alike AS (PARTITION BY event_type, class_type, location, source_location ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY event_type, class_type, location, source_location ORDER BY event_time) AS entry
    FROM steps
)
SELECT
    event_type, class_type, location, source_location, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS reports, count(DISTINCT mission_name) AS mission_count, count(DISTINCT nullif(event_id, '')) AS id_count
FROM numbered
GROUP BY event_type, class_type, location, source_location, entry
