SELECT
    source_endpoint, member_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS occurrences, count(*) / any_value(objects) AS share,
    min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at
FROM (SELECT *, json_type(value) AS kind FROM {{event_members}})
JOIN (SELECT source_endpoint, count(*) AS objects FROM {{event_objects}} GROUP BY ALL) USING (source_endpoint)
GROUP BY ALL
