SELECT
    source_endpoint, timezone('UTC', date_trunc('hour', timezone('UTC', ingested_at)) - to_hours(back)) AS window_start,
    count(*) AS responses, count(*) FILTER (code IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (code = 429) AS throttled, failures / responses AS failure_rate
FROM (SELECT *, {{status_code(response_status)}} AS code, unnest(range(6)) AS back FROM landed_responses)
GROUP BY source_endpoint, window_start
