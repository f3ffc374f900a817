WITH moon AS (
    SELECT
        mission_name, count(*) AS observations,
        min(observation_timestamp_utc) AS first_observation, max(observation_timestamp_utc) AS last_observation,
        min(distance_km) AS min_distance_km, max(distance_km) AS max_distance_km, avg(speed_km_s) AS avg_speed_km_s
    FROM {{current_magnitudes}}
    WHERE target_body = 'moon' AND center = 'earth' AND distance_km > 0
    GROUP BY ALL
), current_events AS (
    SELECT mission_name, event_type, class_type, {{flare_flux(class_type)}} AS flux
    FROM weather_events
    QUALIFY row_number() OVER (
        PARTITION BY {{event_key}}
        ORDER BY (bronze_ingested_at, source_ingestion_run_id, source_response_hash) DESC, class_type DESC NULLS LAST
    ) = 1
), weather AS (
    SELECT
        mission_name, histogram(event_type) AS counts,
        arg_max(class_type, (flux, class_type)) FILTER (event_type = 'FLR' AND flux IS NOT NULL) AS strongest_flare
    FROM current_events
    GROUP BY ALL
)
SELECT
    mission_name, coalesce(observations, 0) AS observations, first_observation, last_observation,
    min_distance_km, max_distance_km, avg_speed_km_s,
    CAST(coalesce(counts['CME'], 0) AS BIGINT) AS cme_events,
    CAST(coalesce(counts['FLR'], 0) AS BIGINT) AS flr_events,
    CAST(coalesce(counts['GST'], 0) AS BIGINT) AS gst_events,
    CAST(coalesce(counts['IPS'], 0) AS BIGINT) AS ips_events,
    CAST(coalesce(counts['SEP'], 0) AS BIGINT) AS sep_events,
    strongest_flare
FROM moon FULL JOIN weather USING (mission_name)
