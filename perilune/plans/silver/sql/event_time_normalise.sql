SELECT member_name, raw_text, {{time_text(raw_text)}} AS utc_time, count(*) AS occurrences
FROM (SELECT member_name, {{json_string(value)}} AS raw_text FROM {{event_members}})
WHERE member_name IN ('eventTime', 'beginTime', 'peakTime', 'endTime', 'submissionTime') AND raw_text IS NOT NULL
GROUP BY member_name, raw_text
