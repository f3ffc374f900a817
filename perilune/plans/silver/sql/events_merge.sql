SELECT
    mission_name, event_type, event_id, event_time, class_type, location, source_location, version_id, note,
    source_ingestion_run_id, source_response_hash, bronze_ingested_at,
    CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER event THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM (
    SELECT *, true AS is_stored FROM weather_events
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM {{event_versions_flatten}}
) candidate
WINDOW event AS (PARTITION BY {{event_key}})
QUALIFY row_number() OVER (
    event
    ORDER BY (bronze_ingested_at, source_ingestion_run_id, source_response_hash, is_stored, element_index) DESC,
        event_time DESC NULLS LAST, submission_time DESC NULLS LAST
) = 1
