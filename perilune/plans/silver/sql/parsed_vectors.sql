SELECT
    ingestion_run_id AS source_ingestion_run_id, response_hash AS source_response_hash,
    'moon' AS target_body, 'earth' AS center,
    julian_date AS observation_julian_date, observed_at AS observation_timestamp_utc,
    state[1] AS x_km, state[2] AS y_km, state[3] AS z_km, state[4] AS vx_km_s, state[5] AS vy_km_s, state[6] AS vz_km_s,
    coalesce(nullif(mission_name, ''), 'lunar_survey') AS mission_name, ingested_at AS bronze_ingested_at
FROM {{vector_lines}}
WHERE verdict = 'valid'
