SELECT
    CAST(row_number() OVER (
        ORDER BY observation_timestamp_utc, mission_name, target_body, center,
            x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s
    ) AS INTEGER) AS place,
    * EXCLUDE (join_window_hours)
FROM {{hourly_rows(6)}}
QUALIFY place <= 50
