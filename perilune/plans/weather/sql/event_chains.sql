WITH RECURSIVE links AS {{event_links}}, ties AS (
    FROM links UNION SELECT mission_name, linked_id, event_id FROM links
), known AS {{identified_events}}, reach(mission_name, origin, event_id) AS (
    SELECT mission_name, event_id, event_id FROM known
    UNION
    SELECT mission_name, origin, linked_id FROM reach JOIN ties USING (mission_name, event_id)
)
SELECT mission_name, event_id, min(origin) AS chain_id, count(*) AS chain_size
FROM reach SEMI JOIN known USING (mission_name, event_id)
GROUP BY ALL
