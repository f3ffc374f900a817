WITH named AS (
    SELECT *, list_distinct(list_transform(
        json_extract({{valid_json(instruments_json)}}, '$[*].displayName'),
        lambda name: nullif({{json_string(name)}}, '')
    )) AS instruments
    FROM weather_events
)
SELECT
    event_type, instrument, count(*) AS reports, count(*) FILTER (len(instruments) = 1) AS sole_reports,
    count(DISTINCT mission_name) AS mission_count, max(event_time) AS last_event_time
FROM (SELECT *, unnest(instruments) AS instrument FROM named)
GROUP BY ALL
