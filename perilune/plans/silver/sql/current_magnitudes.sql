SELECT
    mission_name, target_body, center, observation_timestamp_utc,
    sqrt(x_km * x_km + y_km * y_km + z_km * z_km) AS distance_km,
    sqrt(vx_km_s * vx_km_s + vy_km_s * vy_km_s + vz_km_s * vz_km_s) AS speed_km_s
FROM {{vectors_latest}}
