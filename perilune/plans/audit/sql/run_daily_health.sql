WITH attempts AS (
    SELECT ingestion_run_id, source_endpoint, {{utc_date(min(run_started_at))}} AS run_date
    FROM ingestion_runs
    WHERE source_endpoint IS NOT NULL AND run_started_at IS NOT NULL
    GROUP BY ALL
), endings AS (
    SELECT *, (epoch_us(run_finished_at) - epoch_us(run_started_at)) / 1e6 AS seconds FROM {{final_log_rows}}
)
SELECT
    source_endpoint, run_date, count(*) AS attempts,
    count(*) FILTER (status = 'succeeded') AS succeeded,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status IS NULL) AS unfinished,
    median(seconds) FILTER (seconds >= 0) AS median_seconds,
    max(seconds) FILTER (seconds >= 0) AS max_seconds
FROM attempts LEFT JOIN endings USING (ingestion_run_id, source_endpoint)
GROUP BY ALL
