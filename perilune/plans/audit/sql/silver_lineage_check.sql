WITH bronze AS (
    SELECT
        CASE table_name WHEN 'raw_vector_responses' THEN 'vectors' ELSE 'events' END AS feed,
        ingestion_run_id, response_hash, count(*) AS stored, bool_or(response_status_code = 200) AS succeeded
    FROM {{bronze_responses}}
    GROUP BY ALL
), silver(feed, ingestion_run_id, response_hash, loaded) AS (
    SELECT 'vectors', source_ingestion_run_id, source_response_hash, count(*) FROM ephemeris_vectors GROUP BY ALL
    UNION ALL
    SELECT 'events', source_ingestion_run_id, source_response_hash, count(*) FROM weather_events GROUP BY ALL
)
SELECT
    feed, ingestion_run_id, response_hash, coalesce(stored, 0) AS bronze_rows, coalesce(loaded, 0) AS silver_rows,
    CASE
        WHEN stored IS NULL THEN 'orphan'
        WHEN loaded IS NOT NULL THEN 'loaded'
        WHEN succeeded THEN 'not_loaded'
        ELSE 'failed_fetch'
    END AS lineage
FROM bronze FULL JOIN silver USING (feed, ingestion_run_id, response_hash)
