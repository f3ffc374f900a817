SELECT
    mission_name, target_body, center, observation_timestamp_utc AS hour_utc, x_km, y_km, z_km, false AS interpolated
FROM {{vectors_latest}}
WHERE epoch_us(observation_timestamp_utc) % 3600000000 = 0
UNION ALL
SELECT
    mission_name, target_body, center, hour_utc,
    list_dot_product(weights, [a.x_km, a.vx_km_s, b.x_km, b.vx_km_s]),
    list_dot_product(weights, [a.y_km, a.vy_km_s, b.y_km, b.vy_km_s]),
    list_dot_product(weights, [a.z_km, a.vz_km_s, b.z_km, b.vz_km_s]),
    true
FROM (
    SELECT
        *,
        (epoch_us(hour_utc) - epoch_us(a.observation_timestamp_utc)) / 1e6 / seconds AS s,
        [
            2 * s ** 3 - 3 * s ** 2 + 1, (s ** 3 - 2 * s ** 2 + s) * seconds,
            3 * s ** 2 - 2 * s ** 3, (s ** 3 - s ** 2) * seconds
        ] AS weights
    FROM {{hours_inside_steps}}
    WHERE seconds <= 6 * 3600
)
