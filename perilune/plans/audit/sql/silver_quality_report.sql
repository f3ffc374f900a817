WITH checks AS (
    SELECT 'ephemeris_vectors' AS table_name, mission_name, rule_name, is_broken
    FROM (FROM ephemeris_vectors LEFT JOIN missions USING (mission_name)), (VALUES
        ('unknown_mission', mission_start_date IS NULL),
        ('outside_window', {{utc_date(observation_timestamp_utc)}} NOT BETWEEN mission_start_date AND mission_end_date),
        ('zero_position', x_km = 0 AND y_km = 0 AND z_km = 0),
        ('julian_mismatch', abs((observation_julian_date - 2440587.5) * 86400 - epoch(observation_timestamp_utc)) > 1)
    ) rules(rule_name, is_broken)
    UNION ALL
    SELECT 'weather_events', mission_name, rule_name, is_broken
    FROM (FROM weather_events LEFT JOIN missions USING (mission_name)), (VALUES
        ('unknown_mission', mission_start_date IS NULL),
        ('outside_window', {{utc_date(event_time)}} NOT BETWEEN mission_start_date AND mission_end_date),
        ('no_id', event_id IS NULL OR event_id = ''),
        ('no_time', event_time IS NULL),
        ('ends_before_start', event_end_time < event_start_time)
    ) rules(rule_name, is_broken)
)
SELECT table_name, mission_name, rule_name, count(*) AS checked_rows, count(*) FILTER (is_broken) AS failed_rows
FROM checks
GROUP BY ALL
