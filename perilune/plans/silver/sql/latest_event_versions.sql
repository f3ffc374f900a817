SELECT * EXCLUDE (element_index)
FROM {{event_versions_flatten}}
QUALIFY row_number() OVER (
    PARTITION BY {{event_key}}
    ORDER BY (bronze_ingested_at, source_ingestion_run_id, source_response_hash, element_index) DESC
) = 1
