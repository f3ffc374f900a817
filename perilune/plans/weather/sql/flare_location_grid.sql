WITH flares AS (
    SELECT *, upper(trim(source_location, ' ')) AS place
    FROM weather_events
    WHERE event_type = 'FLR' AND event_time IS NOT NULL
        AND regexp_full_match(source_location, ' *[NSns]\d\d[EWew]\d\d *')
)
SELECT
    {{utc_month(event_time)}} AS event_month,
    CAST(floor(if(place[1] = 'N', 1, -1) * CAST(place[2:3] AS INTEGER) / 10) * 10 AS INTEGER) AS latitude_cell,
    CAST(floor(if(place[4] = 'W', 1, -1) * CAST(place[5:6] AS INTEGER) / 10) * 10 AS INTEGER) AS longitude_cell,
    count(*) AS reports, count(*) FILTER (left(class_type, 1) IN ('M', 'X')) AS major_reports,
    count(DISTINCT active_region_number) AS region_count
FROM flares
WHERE place[2:3] <= '90' AND place[5:6] <= '90'
GROUP BY ALL
