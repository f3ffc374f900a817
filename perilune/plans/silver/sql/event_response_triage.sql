SELECT
    ingestion_run_id, source_endpoint, response_hash,
    CASE
        WHEN response_status_code <> 200 THEN 'http_error'
        WHEN coalesce(response_body, '') = '' THEN 'no_body'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
        WHEN NOT list_contains(kinds, 'OBJECT') THEN 'no_events'
        ELSE 'ok'
    END AS outcome,
    coalesce(len(list_filter(kinds, lambda kind: kind = 'OBJECT')), 0) AS object_elements,
    coalesce(len(list_filter(kinds, lambda kind: kind <> 'OBJECT')), 0) AS other_elements
FROM (
    SELECT *, CASE WHEN response_status_code = 200 THEN json_type(document, '$[*]') END AS kinds
    FROM (SELECT *, {{valid_json(response_body)}} AS document FROM raw_event_responses)
)
