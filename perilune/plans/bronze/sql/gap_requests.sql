WITH expected AS (
    SELECT mission_name, mission_end_date, unnest(generate_series(mission_start_date, mission_end_date, to_hours(1))) AS hour
    FROM missions
), observed AS (
    SELECT mission_name, timezone('UTC', observation_timestamp_utc) AS hour
    FROM ephemeris_vectors
    WHERE target_body = 'moon' AND center = 'earth'
), incomplete_days AS (
    SELECT mission_name, mission_end_date, CAST(hour AS DATE) AS day, count(*) AS missing_hours
    FROM expected ANTI JOIN observed USING (mission_name, hour)
    GROUP BY ALL
), stretches AS (
    SELECT
        mission_name, min(day) AS start_date, least(max(day) + 1, mission_end_date) AS stop_date,
        CAST(sum(missing_hours) AS BIGINT) AS missing_hours
    FROM (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY mission_name ORDER BY day) AS INTEGER) AS stretch
        FROM incomplete_days
    )
    GROUP BY mission_name, mission_end_date, stretch
)
SELECT
    stretches.*, base_url AS request_url,
    '{"CENTER": "500@399", "COMMAND": "301", "CSV_FORMAT": "YES", "EPHEM_TYPE": "VECTORS", "MAKE_EPHEM": "YES", '
    || '"OBJ_DATA": "YES", "START_TIME": "' || start_date || '", "STEP_SIZE": "''1 h''", '
    || '"STOP_TIME": "' || stop_date || '", "VEC_TABLE": "2", "format": "json"}' AS request_params_json
FROM stretches JOIN source_endpoints ON source_endpoint = 'vectors'
