WITH written AS (
    SELECT ingestion_run_id, source_endpoint, count(*) AS new_rows
    FROM (FROM {{new_vector_replies}} UNION ALL BY NAME FROM {{new_event_replies}})
    GROUP BY ALL
), attempts AS (
    SELECT
        ingestion_run_id, source_endpoint, min(ingested_at) AS run_started_at, max(ingested_at) AS run_finished_at,
        count(*) AS records_requested,
        count(response_body) FILTER ({{status_code(response_status)}} = 200) = 0 AS failed
    FROM landed_responses
    WHERE source_endpoint IN ('vectors', 'CME', 'FLR', 'GST', 'IPS', 'SEP')
    GROUP BY ALL
)
SELECT
    ingestion_run_id, source_endpoint, run_started_at, run_finished_at,
    CASE WHEN failed THEN 'failed' WHEN new_rows IS NULL THEN 'skipped' ELSE 'succeeded' END AS status,
    records_requested, coalesce(new_rows, 0) AS records_written,
    CASE WHEN failed THEN 'No 200 with a body among ' || records_requested || ' replies' END AS error_message
FROM attempts LEFT JOIN written USING (ingestion_run_id, source_endpoint)
