WITH stored AS MATERIALIZED (
    FROM {{accepted_replies}}
    QUALIFY row_number() OVER (PARTITION BY source_endpoint, response_hash ORDER BY ingested_at, landing_id) = 1
), raw_vector_responses AS (
    FROM stored WHERE source_endpoint = 'vectors'
), raw_event_responses AS (
    FROM stored WHERE source_endpoint IN ('CME', 'FLR', 'GST', 'IPS', 'SEP')
)
FROM {{stream_gold_refresh}}
