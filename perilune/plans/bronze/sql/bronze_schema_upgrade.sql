SELECT
    ingestion_run_id, source_endpoint, coalesce(r.event_type, source_endpoint) AS event_type, response_hash,
    ingested_at, coalesce(r.ingested_date, {{utc_date(ingested_at)}}) AS ingested_date,
    r.event_type IS NULL OR r.ingested_date IS NULL AS upgraded
FROM raw_event_responses r
