WITH latest AS (
    SELECT
        mission_name, e, json_extract(e, '$.allKpIndex[*]') AS readings,
        coalesce(nullif({{json_string(e -> 'gstID')}}, ''), {{json_string(e -> 'activityID')}}) AS event_id
    FROM {{event_objects}}
    WHERE source_endpoint = 'GST' AND event_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY mission_name, event_id ORDER BY (ingested_at, ingestion_run_id, response_hash, element_index) DESC
    ) = 1
)
SELECT
    mission_name, event_id, CAST(place - 1 AS INTEGER) AS reading_index,
    {{time_text(e ->> 'startTime')}} AS start_time, {{time_text(reading ->> 'observedTime')}} AS observed_at,
    {{json_number(reading -> 'kpIndex')}} AS kp_index,
    max(kp_index) OVER (PARTITION BY mission_name, event_id) AS storm_peak_kp
FROM (SELECT *, generate_subscripts(readings, 1) AS place, unnest(readings) AS reading FROM latest)
WHERE json_type(reading) = 'OBJECT'
