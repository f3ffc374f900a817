FROM (
    SELECT *, timezone('UTC', unnest(generate_series(
        date_trunc('hour', timezone('UTC', a.observation_timestamp_utc)),
        timezone('UTC', b.observation_timestamp_utc),
        to_hours(1)
    ))) AS hour_utc
    FROM {{track_steps}}
)
WHERE hour_utc > a.observation_timestamp_utc AND hour_utc < b.observation_timestamp_utc
