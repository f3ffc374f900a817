WITH parsed AS {{parsed_vectors}}
FROM parsed
UNION ALL BY NAME
SELECT COLUMNS(lambda name: name <> 'processed_at')
FROM ephemeris_vectors ANTI JOIN parsed USING (source_ingestion_run_id)
