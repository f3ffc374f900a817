WITH flares AS (
    SELECT DISTINCT
        mission_name, active_region_number, event_id, event_time, class_type, {{flare_flux(class_type)}} AS flux
    FROM weather_events
    WHERE event_type = 'FLR' AND active_region_number IS NOT NULL AND flux IS NOT NULL
)
SELECT
    mission_name,
    CAST(row_number() OVER (
        PARTITION BY mission_name ORDER BY sum(flux) DESC, active_region_number
    ) AS INTEGER) AS place,
    active_region_number, count(*) AS flare_count, CAST(sum(flux) AS BIGINT) AS total_flux,
    last(class_type ORDER BY flux, class_type) AS strongest_class
FROM flares
GROUP BY mission_name, active_region_number
QUALIFY place <= 3
