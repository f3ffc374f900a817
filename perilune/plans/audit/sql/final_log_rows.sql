FROM ingestion_runs
WHERE source_endpoint IS NOT NULL AND status IN ('succeeded', 'failed', 'skipped')
QUALIFY row_number() OVER (
    PARTITION BY ingestion_run_id, source_endpoint
    ORDER BY created_at DESC NULLS LAST, status DESC, records_written DESC NULLS LAST,
        run_finished_at DESC NULLS LAST, run_started_at DESC NULLS LAST
) = 1
