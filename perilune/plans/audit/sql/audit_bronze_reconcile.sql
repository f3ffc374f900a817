SELECT
    ingestion_run_id, source_endpoint, status, records_written AS records_logged,
    coalesce(bronze_rows, 0) AS records_stored,
    CASE
        WHEN status IS NULL THEN 'unlogged'
        WHEN records_stored < coalesce(records_logged, 0) THEN 'missing_rows'
        ELSE 'extra_rows'
    END AS finding
FROM {{final_log_rows}}
FULL JOIN (SELECT ingestion_run_id, source_endpoint, count(*) AS bronze_rows FROM {{bronze_responses}} GROUP BY ALL)
    USING (ingestion_run_id, source_endpoint)
WHERE records_stored <> coalesce(records_logged, 0)
