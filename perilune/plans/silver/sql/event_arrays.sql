SELECT
    ingestion_run_id, response_hash, ingested_at, source_endpoint, request_params_json,
    coalesce(event_type, source_endpoint) AS event_type,
    coalesce(nullif(mission_name, ''), 'lunar_survey') AS mission_name,
    json_extract(document, '$[*]') AS elements
FROM (SELECT *, {{valid_json(response_body)}} AS document FROM raw_event_responses)
WHERE response_status_code = 200 AND json_type(document) = 'ARRAY'
