SELECT
    ingestion_run_id, source_endpoint, response_hash, ingested_at, url AS request_url, params AS request_params_json,
    url <> r.request_url OR params <> r.request_params_json AS redacted
FROM (
    SELECT
        *,
        regexp_replace(request_url, '([?&])api_key=[^&#]*', '\1api_key=REDACTED', 'g') AS url,
        regexp_replace(request_params_json, '("api_key"\s*:\s*)"([^"\\]|\\.)*"', '\1"REDACTED"', 'g') AS params
    FROM raw_event_responses
) r
