SELECT
    l.landing_id, l.ingestion_run_id, l.source_endpoint, l.source_endpoint AS event_type, l.request_url,
    {{spaced_json(json_normalize(l.request_params_json))}} AS request_params_json,
    {{status_code(l.response_status)}} AS response_status_code,
    l.response_body, sha256(l.response_body) AS response_hash,
    l.ingested_at, {{utc_date(l.ingested_at)}} AS ingested_date,
    l.mission_name, m.mission_start_date, m.mission_end_date
FROM landed_responses l LEFT JOIN missions m ON m.mission_name = l.mission_name
WHERE response_status_code IS NOT NULL AND l.response_body IS NOT NULL
