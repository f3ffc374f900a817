WITH replies AS (
    FROM {{accepted_replies}}
    WHERE response_status_code = 200 AND source_endpoint IN ('vectors', 'CME', 'FLR', 'GST', 'IPS', 'SEP')
),
unloaded AS (
    SELECT mission_name, 'vectors' AS source_endpoint, source_response_hash, bronze_ingested_at
    FROM {{parsed_vectors}} ANTI JOIN ephemeris_vectors USING (source_ingestion_run_id, source_response_hash)
    UNION
    SELECT mission_name, event_type, source_response_hash, bronze_ingested_at
    FROM {{events_merge}} WHERE merge_action <> 'kept'
),
fetches AS (
    SELECT mission_name, source_endpoint, ingested_at, 'landing' AS waits_in
    FROM replies ANTI JOIN {{bronze_responses}} USING (source_endpoint, response_hash)
    UNION ALL
    SELECT mission_name, source_endpoint, bronze_ingested_at, 'bronze' FROM unloaded
    UNION ALL
    SELECT mission_name, source_endpoint, ingested_at, NULL FROM replies
    UNION ALL
    SELECT mission_name, source_endpoint, ingested_at, NULL FROM {{bronze_responses}} WHERE response_status_code = 200
)
SELECT
    coalesce(nullif(mission_name, ''), 'lunar_survey') AS mission_name, source_endpoint,
    max(ingested_at) AS newest_fetch,
    count(*) FILTER (waits_in = 'landing') AS waiting_in_landing,
    count(*) FILTER (waits_in = 'bronze') AS waiting_in_bronze,
    min(ingested_at) FILTER (waits_in IS NOT NULL) AS waiting_since,
    coalesce((epoch_us((SELECT max(ingested_at) FROM fetches)) - epoch_us(waiting_since)) // 3600000000 + 1, 0)
        AS silver_lag_hours
FROM fetches
GROUP BY 1, 2
