SELECT * EXCLUDE (processed_at), count(*) OVER same_time AS stored_rows
FROM ephemeris_vectors
WINDOW same_time AS (PARTITION BY mission_name, target_body, center, observation_timestamp_utc)
QUALIFY row_number() OVER (same_time ORDER BY bronze_ingested_at DESC, source_ingestion_run_id DESC) = 1
