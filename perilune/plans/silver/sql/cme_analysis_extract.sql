WITH latest AS (
    SELECT
        mission_name, {{json_string(e -> 'activityID')}} AS event_id, e,
        list_filter(json_extract(e, '$.cmeAnalyses[*]'), lambda a: json_type(a) = 'OBJECT') AS objects
    FROM {{event_objects}}
    WHERE source_endpoint = 'CME' AND event_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY mission_name, event_id ORDER BY (ingested_at, ingestion_run_id, response_hash, element_index) DESC
    ) = 1
), chosen AS (
    SELECT *, coalesce(
        list_filter(objects, lambda a: CAST(json_extract(a, '$.isMostAccurate') AS VARCHAR) = 'true')[-1], objects[-1]
    ) AS analysis
    FROM latest
)
SELECT
    mission_name, event_id, {{time_text(e ->> 'startTime')}} AS start_time,
    CAST(coalesce(len(objects), 0) AS INTEGER) AS analyses,
    {{json_number(analysis -> 'speed')}} AS speed_km_s, {{json_number(analysis -> 'halfAngle')}} AS half_angle_deg
FROM chosen
