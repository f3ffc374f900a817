WITH responses AS (
    SELECT
        coalesce(nullif(mission_name, ''), 'lunar_survey') AS mission_name,
        source_endpoint, ingested_at, response_status_code,
        response_status_code = 200 AND CASE table_name
            WHEN 'raw_event_responses' THEN json_type({{valid_json(response_body)}}) = 'ARRAY'
            ELSE contains(response_body, '$$SOE') AND NOT contains(response_body, 'INPUT ERROR')
        END AS usable
    FROM {{bronze_responses}}
)
SELECT
    mission_name, source_endpoint, count(ingested_at) AS attempts, max(ingested_at) AS last_attempt_at,
    last(response_status_code ORDER BY ingested_at, response_status_code) AS last_status_code
FROM (SELECT mission_name, source_endpoint FROM missions, source_endpoints)
LEFT JOIN responses USING (mission_name, source_endpoint)
GROUP BY ALL
HAVING count(*) FILTER (usable) = 0
