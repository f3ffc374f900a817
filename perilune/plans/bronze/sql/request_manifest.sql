SELECT
    mission_name, source_endpoint, source_system,
    CASE WHEN source_endpoint = 'vectors' THEN base_url ELSE base_url || '/' || source_endpoint END AS request_url,
    CASE WHEN source_endpoint = 'vectors' THEN
        '{"CENTER": "500@399", "COMMAND": "301", "CSV_FORMAT": "YES", "EPHEM_TYPE": "VECTORS", "MAKE_EPHEM": "YES", '
        || '"OBJ_DATA": "YES", "START_TIME": "' || mission_start_date || '", "STEP_SIZE": "''1 h''", '
        || '"STOP_TIME": "' || mission_end_date || '", "VEC_TABLE": "2", "format": "json"}'
    ELSE
        '{"endDate": "' || mission_end_date || '", "startDate": "' || mission_start_date || '"}'
    END AS request_params_json
FROM missions, source_endpoints
