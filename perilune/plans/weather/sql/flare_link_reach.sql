WITH RECURSIVE links AS {{event_links}}, reach(mission_name, event_id, hops, source_id)
USING KEY (mission_name, event_id) AS (
    SELECT DISTINCT mission_name, event_id, 0, event_id
    FROM weather_events
    WHERE event_type = 'FLR' AND starts_with(class_type, 'X') AND event_id <> ''
    UNION ALL
    SELECT l.mission_name, l.linked_id, min(r.hops) + 1, min(r.source_id)
    FROM reach r
    JOIN links l USING (mission_name, event_id)
    ANTI JOIN recurring.reach seen ON seen.mission_name = l.mission_name AND seen.event_id = l.linked_id
    GROUP BY ALL
)
SELECT mission_name, event_id, hops, source_id, event_type IS NOT NULL AS is_stored
FROM reach LEFT JOIN {{identified_events}} USING (mission_name, event_id)
