WITH winners AS {{latest_event_versions}}
FROM winners
UNION ALL BY NAME
SELECT COLUMNS(lambda name: name <> 'processed_at')
FROM weather_events
WHERE mission_name NOT IN (SELECT unnest([mission_name, 'lunar_survey']) FROM winners)
