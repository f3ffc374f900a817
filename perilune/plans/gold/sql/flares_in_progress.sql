WITH flares AS (
    SELECT DISTINCT mission_name, event_id, epoch_us(event_start_time) AS begins, epoch_us(event_end_time) AS ends
    FROM weather_events
    WHERE event_type = 'FLR' AND event_end_time > event_start_time
), slots AS (
    SELECT *, epoch_us(observation_timestamp_utc) AS opens, opens + 3600000000 AS closes FROM {{mission_times}}
), shares AS (
    SELECT
        mission_name, observation_timestamp_utc,
        least(ends, closes) - greatest(begins, opens, max(ends) OVER (
            PARTITION BY mission_name, opens ORDER BY begins ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS newly_covered
    FROM slots JOIN flares USING (mission_name)
    WHERE begins < closes AND ends > opens
)
SELECT
    mission_name, observation_timestamp_utc, count(newly_covered) AS flare_count,
    CAST(sum(greatest(newly_covered, 0)) // 1000000 AS BIGINT) AS flare_seconds
FROM slots LEFT JOIN shares USING (mission_name, observation_timestamp_utc)
GROUP BY ALL
