SELECT
    table_name, ingestion_run_id, source_endpoint, ingested_at, response_hash, sha256(response_body) AS actual_hash,
    CASE WHEN response_body IS NULL THEN 'no_body' ELSE 'mismatch' END AS problem
FROM {{bronze_responses}}
WHERE response_body IS NULL OR response_hash <> sha256(response_body)
