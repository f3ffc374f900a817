WITH flares AS (
    SELECT DISTINCT mission_name, event_id, event_time, class_type, {{flare_flux(class_type)}} AS flux
    FROM weather_events
    WHERE event_type = 'FLR' AND event_time IS NOT NULL AND flux IS NOT NULL
)
SELECT DISTINCT
    mission_name, event_time, count(*) OVER past_day AS flares_24h,
    CAST(sum(flux) OVER past_day AS BIGINT) AS flux_24h, max(flux) OVER past_day AS peak_flux_24h
FROM flares
WINDOW past_day AS (
    PARTITION BY mission_name ORDER BY epoch_us(event_time) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
