SELECT ingestion_run_id, source_endpoint, status, created_at, rule_name
FROM ingestion_runs, (VALUES
    ('bad_status', coalesce(status, '') NOT IN ('started', 'succeeded', 'failed', 'skipped')),
    ('no_finish', status IN ('succeeded', 'failed', 'skipped') AND run_finished_at IS NULL),
    ('negative_duration', run_finished_at < run_started_at),
    ('negative_count', records_written < 0),
    ('no_error_text', status = 'failed' AND (error_message IS NULL OR error_message = ''))
) rules(rule_name, is_broken)
WHERE is_broken
