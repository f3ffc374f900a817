WITH ephemeris_vectors AS MATERIALIZED {{parsed_vectors}}, weather_events AS MATERIALIZED {{latest_event_versions}}
FROM {{serving_summary_refresh}}
