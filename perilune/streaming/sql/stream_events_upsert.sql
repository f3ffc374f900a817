SELECT
    mission_name, event_type, event_id, event_time, class_type, location, source_location, version_id, note,
    source_ingestion_run_id, source_response_hash, bronze_ingested_at
FROM {{latest_event_versions}}
