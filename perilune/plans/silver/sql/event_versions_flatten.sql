SELECT
    ingestion_run_id AS source_ingestion_run_id, response_hash AS source_response_hash, event_type,
    coalesce(
        nullif({{json_string(json_extract(e, '/' || lower(event_type) || 'ID'))}}, ''),
        {{json_string(e -> 'activityID')}}
    ) AS event_id,
    {{json_string(e -> 'catalog')}} AS catalog,
    {{time_text(coalesce(nullif(e ->> 'eventTime', ''), e ->> 'beginTime'))}} AS event_time,
    {{time_text(e ->> 'beginTime')}} AS event_start_time,
    {{time_text(e ->> 'peakTime')}} AS event_peak_time,
    {{time_text(e ->> 'endTime')}} AS event_end_time,
    {{time_text(e ->> 'submissionTime')}} AS submission_time,
    {{json_int(e -> 'versionId')}} AS version_id,
    {{json_string(e -> 'location')}} AS location,
    {{json_string(e -> 'sourceLocation')}} AS source_location,
    {{json_int(e -> 'activeRegionNum')}} AS active_region_number,
    {{json_string(e -> 'classType')}} AS class_type,
    {{json_string(e -> 'link')}} AS link,
    {{json_text(e -> 'instruments')}} AS instruments_json,
    {{json_text(e -> 'linkedEvents')}} AS linked_events_json,
    {{json_text(e -> 'sentNotifications')}} AS sent_notifications_json,
    {{json_string(e -> 'note')}} AS note,
    mission_name, ingested_at AS bronze_ingested_at, element_index
FROM {{event_objects}}
