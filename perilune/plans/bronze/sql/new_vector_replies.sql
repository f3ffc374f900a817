SELECT * EXCLUDE (landing_id, event_type), 'ephemeris_service' AS source_system
FROM {{accepted_replies}}
WHERE source_endpoint = 'vectors' AND response_hash NOT IN (SELECT response_hash FROM raw_vector_responses)
QUALIFY row_number() OVER (PARTITION BY response_hash ORDER BY ingested_at, landing_id) = 1
