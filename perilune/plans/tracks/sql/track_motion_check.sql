SELECT
    mission_name, target_body, center,
    a.observation_timestamp_utc AS step_start, b.observation_timestamp_utc AS step_end,
    sqrt((b.x_km - a.x_km) ** 2 + (b.y_km - a.y_km) ** 2 + (b.z_km - a.z_km) ** 2) AS moved_km,
    sqrt(
        (b.x_km - a.x_km - (a.vx_km_s + b.vx_km_s) / 2 * seconds) ** 2
        + (b.y_km - a.y_km - (a.vy_km_s + b.vy_km_s) / 2 * seconds) ** 2
        + (b.z_km - a.z_km - (a.vz_km_s + b.vz_km_s) / 2 * seconds) ** 2
    ) AS residual_km
FROM {{track_steps}}
WHERE seconds <= 3600 AND residual_km > 1 AND residual_km > 0.05 * moved_km
