SELECT
    t.mission_name, observation_timestamp_utc, observed_at AS kp_observed_at, kp_index, event_id AS storm_id,
    CASE
        WHEN kp_index >= 9 THEN 'G5' WHEN kp_index >= 7.5 THEN 'G4' WHEN kp_index >= 6.5 THEN 'G3'
        WHEN kp_index >= 5.5 THEN 'G2' WHEN kp_index >= 4.5 THEN 'G1' ELSE 'G0'
    END AS storm_scale
FROM {{mission_times}} t
JOIN {{storm_kp_readings}} r ON r.mission_name = t.mission_name
    AND observation_timestamp_utc >= observed_at AND observation_timestamp_utc < observed_at + to_hours(3)
WHERE kp_index IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY t.mission_name, observation_timestamp_utc ORDER BY observed_at DESC, kp_index DESC, event_id DESC
) = 1
