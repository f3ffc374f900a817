SELECT * EXCLUDE (landing_id), 'weather_service' AS source_system
FROM {{accepted_replies}} a
ANTI JOIN raw_event_responses s USING (response_hash, event_type, source_endpoint)
WHERE source_endpoint IN ('CME', 'FLR', 'GST', 'IPS', 'SEP')
QUALIFY row_number() OVER (PARTITION BY event_type, response_hash ORDER BY ingested_at, landing_id) = 1
