SELECT
    landing_id, ingestion_run_id, source_endpoint, response_status, ingested_at,
    CASE
        WHEN base_url IS NULL THEN 'unknown_endpoint'
        WHEN {{status_code(response_status)}} IS NULL THEN 'bad_status'
        WHEN response_body IS NULL THEN 'no_body'
    END AS reason
FROM landed_responses LEFT JOIN source_endpoints USING (source_endpoint)
WHERE reason IS NOT NULL
