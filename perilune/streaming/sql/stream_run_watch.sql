SELECT
    * EXCLUDE (clock),
    CASE
        WHEN start_logged_at IS NULL AND end_logged_at IS NOT NULL THEN 'no_start'
        WHEN end_logged_at > start_logged_at + to_hours(1) THEN 'slow'
        WHEN end_logged_at IS NULL AND clock > start_logged_at + to_hours(1) THEN 'hanging'
    END AS finding
FROM (
    SELECT
        ingestion_run_id, source_endpoint,
        min(created_at) FILTER (status = 'started') AS start_logged_at,
        min(created_at) FILTER (status IN ('succeeded', 'failed', 'skipped')) AS end_logged_at
    FROM ingestion_runs
    WHERE source_endpoint IS NOT NULL
    GROUP BY ALL
), (SELECT max(created_at) AS clock FROM ingestion_runs)
WHERE finding IS NOT NULL
