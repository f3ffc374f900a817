WITH replies AS (
    SELECT *, {{status_code(response_status)}} IS DISTINCT FROM 200 AS failed FROM landed_responses
), numbered AS (
    SELECT
        *,
        lead(ingested_at) OVER in_order AS next_at,
        row_number() OVER in_order
            - row_number() OVER (PARTITION BY source_endpoint, failed ORDER BY ingested_at, landing_id) AS stretch
    FROM replies
    WINDOW in_order AS (PARTITION BY source_endpoint ORDER BY ingested_at, landing_id)
)
SELECT
    source_endpoint, first(landing_id ORDER BY ingested_at, landing_id) AS first_landing_id,
    min(ingested_at) AS started_at, max(ingested_at) AS last_failure_at,
    last(next_at ORDER BY ingested_at, landing_id) AS recovered_at,
    count(*) AS failures, count(DISTINCT ingestion_run_id) AS run_count
FROM numbered
WHERE failed
GROUP BY source_endpoint, stretch
HAVING count(*) >= 2
