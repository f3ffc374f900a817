SELECT
    table_name,
    CAST(row_number() OVER (
        PARTITION BY table_name
        ORDER BY ingested_at DESC, event_type NULLS FIRST, ingestion_run_id, source_endpoint, response_hash
    ) AS INTEGER) AS place,
    ingestion_run_id, source_system, source_endpoint, event_type, response_status_code,
    CAST(length(response_body) AS INTEGER) AS response_body_length,
    response_hash, ingested_at, ingested_date, mission_name
FROM {{bronze_responses}}
QUALIFY place <= CASE table_name WHEN 'raw_vector_responses' THEN 10 ELSE 20 END
