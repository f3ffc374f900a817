SELECT
    table_name, source_endpoint, response_hash, ingestion_run_id, ingested_at, mission_name,
    count(*) OVER same_response AS copies, max(ingested_at) OVER same_response AS last_seen_at
FROM {{bronze_responses}}
WINDOW same_response AS (
    PARTITION BY table_name, response_hash, CASE WHEN table_name = 'raw_event_responses' THEN source_endpoint END
)
QUALIFY row_number() OVER (same_response ORDER BY ingested_at, ingestion_run_id) = 1
