SELECT * EXCLUDE (processed_at), count(*) OVER event AS stored_rows
FROM (
    SELECT
        coalesce(event_id, concat(
            event_type, '|', timezone('UTC', event_time), '|', class_type, '|', location, '|', source_location
        )) AS natural_key,
        *
    FROM weather_events
)
WINDOW event AS (PARTITION BY mission_name, event_type, natural_key)
QUALIFY row_number() OVER (
    event
    ORDER BY (bronze_ingested_at, source_ingestion_run_id, source_response_hash) DESC,
        event_time DESC NULLS LAST, submission_time DESC NULLS LAST
) = 1
