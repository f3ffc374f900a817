SELECT *, [cme_status, flr_status, gst_status, ips_status, sep_status]
    IS NOT DISTINCT FROM [200, 200, 200, 200, 200] AS all_ok
FROM (
    SELECT
        ingestion_run_id, min(ingested_at) AS started_at, count(*) AS records_requested,
        last(code ORDER BY ingested_at, landing_id) FILTER (source_endpoint = 'CME') AS cme_status,
        last(code ORDER BY ingested_at, landing_id) FILTER (source_endpoint = 'FLR') AS flr_status,
        last(code ORDER BY ingested_at, landing_id) FILTER (source_endpoint = 'GST') AS gst_status,
        last(code ORDER BY ingested_at, landing_id) FILTER (source_endpoint = 'IPS') AS ips_status,
        last(code ORDER BY ingested_at, landing_id) FILTER (source_endpoint = 'SEP') AS sep_status
    FROM (SELECT *, {{status_code(response_status)}} AS code FROM landed_responses)
    WHERE source_endpoint IN ('CME', 'FLR', 'GST', 'IPS', 'SEP')
    GROUP BY ALL
)
