WITH fetches AS (
    SELECT
        mission_name, source_endpoint, ingested_at, elements,
        coalesce(request_params_json ->> 'startDate', '') AS start_date,
        coalesce(request_params_json ->> 'endDate', '') AS end_date
    FROM {{event_arrays}}
), seen AS (
    SELECT
        mission_name, source_endpoint, start_date, end_date,
        coalesce(
            nullif({{json_string(json_extract(e, '/' || lower(source_endpoint) || 'ID'))}}, ''),
            {{json_string(e -> 'activityID')}}
        ) AS event_id,
        max(ingested_at) AS last_seen_at
    FROM (SELECT *, unnest(elements) AS e FROM fetches)
    GROUP BY ALL
)
SELECT seen.*, min(ingested_at) AS missing_since
FROM seen JOIN fetches USING (mission_name, source_endpoint, start_date, end_date)
WHERE event_id <> '' AND ingested_at > last_seen_at
GROUP BY ALL
