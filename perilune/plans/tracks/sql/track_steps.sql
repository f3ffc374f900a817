SELECT *, (epoch_us(b.observation_timestamp_utc) - epoch_us(a.observation_timestamp_utc)) / 1e6 AS seconds
FROM (
    SELECT
        mission_name, target_body, center, state AS a,
        lead(state) OVER (PARTITION BY mission_name, target_body, center ORDER BY observation_timestamp_utc) AS b
    FROM {{vectors_latest}} state
)
