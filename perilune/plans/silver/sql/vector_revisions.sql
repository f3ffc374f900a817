SELECT
    mission_name, target_body, center, observation_timestamp_utc, run_count,
    a.source_ingestion_run_id AS first_run_id, b.source_ingestion_run_id AS latest_run_id,
    list_distance([a.x_km, a.y_km, a.z_km], [b.x_km, b.y_km, b.z_km]) AS position_shift_km,
    list_distance([a.vx_km_s, a.vy_km_s, a.vz_km_s], [b.vx_km_s, b.vy_km_s, b.vz_km_s]) AS velocity_shift_km_s
FROM (
    SELECT
        mission_name, target_body, center, observation_timestamp_utc,
        count(DISTINCT source_ingestion_run_id) AS run_count,
        first(v ORDER BY bronze_ingested_at, source_ingestion_run_id) AS a,
        last(v ORDER BY bronze_ingested_at, source_ingestion_run_id) AS b
    FROM ephemeris_vectors v
    GROUP BY ALL
)
WHERE run_count >= 2
