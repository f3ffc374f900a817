WITH states AS (
    SELECT
        *,
        array_value(x_km, y_km, z_km) AS r, array_value(vx_km_s, vy_km_s, vz_km_s) AS v,
        array_value(
            y_km * vz_km_s - z_km * vy_km_s, z_km * vx_km_s - x_km * vz_km_s, x_km * vy_km_s - y_km * vx_km_s
        ) AS h,
        sqrt(array_dot_product(r, r)) AS radius,
        CASE WHEN radius > 0 THEN CASE center WHEN 'earth' THEN 398600.4418 WHEN 'moon' THEN 4902.8 END END AS mu
    FROM {{vectors_latest}}
)
SELECT
    mission_name, target_body, center, observation_timestamp_utc,
    1 / nullif(2 / nullif(radius, 0) - array_dot_product(v, v) / mu, 0) AS semi_major_axis_km,
    CASE WHEN mu IS NOT NULL THEN sqrt(list_sum(
        list_transform([1, 2, 3], lambda i: (array_cross_product(v, h)[i] / mu - r[i] / radius) ** 2)
    )) END AS eccentricity,
    CASE WHEN mu IS NOT NULL AND array_dot_product(h, h) > 0 THEN
        degrees(acos(h[3] / sqrt(array_dot_product(h, h))))
    END AS inclination_deg
FROM states
