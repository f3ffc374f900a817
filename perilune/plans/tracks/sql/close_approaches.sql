WITH bodies AS (
    SELECT target_body, center, observation_timestamp_utc, [x_km, y_km, z_km] AS place
    FROM ephemeris_vectors
    QUALIFY row_number() OVER (
        PARTITION BY target_body, center, observation_timestamp_utc
        ORDER BY bronze_ingested_at DESC, source_ingestion_run_id DESC
    ) = 1 AND place <> [0, 0, 0]
)
SELECT
    center, a.target_body AS body_a, b.target_body AS body_b, count(*) AS close_times,
    min(observation_timestamp_utc) AS first_close_at, max(observation_timestamp_utc) AS last_close_at,
    min(list_distance(a.place, b.place)) AS min_separation_km
FROM bodies a JOIN bodies b USING (center, observation_timestamp_utc)
WHERE a.target_body < b.target_body AND list_distance(a.place, b.place) <= 1000
GROUP BY ALL
