WITH expected AS (
    SELECT mission_name, timezone('UTC', unnest(generate_series(mission_start_date, mission_end_date, to_hours(1)))) AS hour
    FROM missions
), observed AS (
    SELECT DISTINCT mission_name, observation_timestamp_utc AS hour, true AS covered
    FROM ephemeris_vectors
    WHERE target_body = 'moon' AND center = 'earth'
)
SELECT
    mission_name, count(hour) AS expected_hours, count(covered) AS covered_hours,
    count(hour) - count(covered) AS missing_hours, min(hour) FILTER (covered IS NULL) AS first_missing_hour
FROM missions LEFT JOIN expected USING (mission_name) LEFT JOIN observed USING (mission_name, hour)
GROUP BY ALL
