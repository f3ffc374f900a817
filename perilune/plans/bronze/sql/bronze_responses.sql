SELECT 'raw_event_responses' AS table_name, * FROM raw_event_responses
UNION ALL BY NAME
SELECT 'raw_vector_responses' AS table_name, * FROM raw_vector_responses
