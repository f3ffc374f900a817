SELECT
    ingestion_run_id AS source_ingestion_run_id, response_hash AS source_response_hash, event_type, element_index,
    member_name, {{json_text(value)}} AS value_json,
    CASE
        WHEN member_name IN ('eventTime', 'beginTime', 'peakTime', 'endTime', 'submissionTime')
            AND value_json <> '""' AND {{time_text(value ->> '$')}} IS NULL THEN 'bad_time'
        WHEN member_name IN ('versionId', 'activeRegionNum') AND {{json_int(value)}} IS NULL THEN 'not_an_integer'
        WHEN member_name IN (
            lower(event_type) || 'ID', 'activityID', 'catalog', 'location', 'sourceLocation', 'classType', 'link', 'note'
        ) AND json_type(value) <> 'VARCHAR' THEN 'not_a_string'
    END AS reason
FROM {{event_members}}
WHERE value_json IS NOT NULL AND reason IS NOT NULL
