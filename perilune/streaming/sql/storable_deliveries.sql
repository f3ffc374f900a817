SELECT source_endpoint, response_hash, length(response_body) AS response_body_length, landing_id, ingested_at
FROM {{accepted_replies}}
WHERE source_endpoint IN ('vectors', 'CME', 'FLR', 'GST', 'IPS', 'SEP')
