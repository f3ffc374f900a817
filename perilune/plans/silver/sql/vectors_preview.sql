SELECT
    CAST(row_number() OVER (ORDER BY observation_timestamp_utc, source_ingestion_run_id) AS INTEGER) AS place,
    * EXCLUDE (source_response_hash, observation_julian_date, bronze_ingested_at)
FROM ephemeris_vectors
QUALIFY place <= 25
