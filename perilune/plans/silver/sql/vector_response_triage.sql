WITH blocks AS (
    SELECT
        ingestion_run_id,
        count(*) FILTER (verdict = 'valid') AS valid,
        count(*) FILTER (verdict NOT IN ('valid', 'blank')) AS rejected,
        min(observed_at) FILTER (verdict = 'valid') AS first_observation,
        max(observed_at) FILTER (verdict = 'valid') AS last_observation
    FROM {{vector_lines}}
    GROUP BY ALL
)
SELECT
    ingestion_run_id,
    CASE
        WHEN response_status_code <> 200 THEN 'http_error'
        WHEN coalesce(response_body, '') = '' THEN 'no_body'
        WHEN contains(response_body, 'INPUT ERROR') THEN 'input_error'
        WHEN valid IS NULL THEN 'no_block'
        WHEN valid = 0 THEN 'no_vectors'
        ELSE 'ok'
    END AS outcome,
    coalesce(valid, 0) AS valid_lines, coalesce(rejected, 0) AS rejected_lines, first_observation, last_observation
FROM raw_vector_responses LEFT JOIN blocks USING (ingestion_run_id)
