WITH all_vector_responses AS MATERIALIZED (FROM raw_vector_responses UNION ALL BY NAME FROM {{new_vector_replies}}),
all_event_responses AS MATERIALIZED (FROM raw_event_responses UNION ALL BY NAME FROM {{new_event_replies}}),
all_vectors AS MATERIALIZED (WITH raw_vector_responses AS (FROM all_vector_responses) FROM {{silver_vectors_load}}),
all_events AS MATERIALIZED (WITH raw_event_responses AS (FROM all_event_responses) FROM {{silver_events_load}}),
summary AS MATERIALIZED (
    WITH ephemeris_vectors AS (FROM all_vectors), weather_events AS (FROM all_events) FROM {{serving_summary_refresh}}
),
counted(table_name, mission, weight) AS (
    SELECT 'raw_vector_responses', mission_name, 1 FROM all_vector_responses
    UNION ALL SELECT 'raw_event_responses', mission_name, 1 FROM all_event_responses
    UNION ALL SELECT 'ephemeris_vectors', mission_name, 1 FROM all_vectors
    UNION ALL SELECT unnest(['weather_events', 'serving_events']), mission_name, 1 FROM all_events
    UNION ALL SELECT unnest(['hourly', 'timeline', 'serving_timeline']), mission_name, timeline_hours FROM summary
    UNION ALL SELECT 'serving_summary', mission_name, 1 FROM summary
)
SELECT
    table_name, coalesce(nullif(mission, ''), 'lunar_survey') AS mission_name, CAST(sum(weight) AS BIGINT) AS row_count
FROM counted
GROUP BY ALL
