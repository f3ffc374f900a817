SELECT
    event_type, {{utc_month(event_time)}} AS event_month,
    count(*) AS reports, count(*) FILTER (delay > 360) AS late_reports,
    quantile_cont(delay, 0.5) AS median_minutes, quantile_cont(delay, 0.9) AS p90_minutes, max(delay) AS max_minutes
FROM (SELECT *, (epoch_us(submission_time) - epoch_us(event_time)) / 60e6 AS delay FROM weather_events)
WHERE delay IS NOT NULL
GROUP BY ALL
