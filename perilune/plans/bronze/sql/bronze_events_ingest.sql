SELECT
    ingestion_run_id, source_system, source_endpoint, event_type, request_url, request_params_json,
    response_status_code, CAST(length(response_body) AS INTEGER) AS response_body_length, response_hash,
    ingested_at, ingested_date, mission_name, mission_start_date, mission_end_date
FROM (FROM raw_event_responses UNION ALL BY NAME FROM {{new_event_replies}})
