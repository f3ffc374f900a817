WITH links AS {{event_links}}, known AS {{identified_events}}
SELECT
    l.mission_name, l.event_id, l.linked_id, b.event_id IS NOT NULL AS is_stored, b.event_type AS linked_type,
    EXISTS (
        FROM links back
        WHERE back.mission_name = l.mission_name AND back.event_id = l.linked_id AND back.linked_id = l.event_id
    ) AS is_mutual,
    CAST(floor((epoch_us(b.event_time) - epoch_us(a.event_time)) / 1e6) AS BIGINT) AS lag_seconds
FROM links l
JOIN known a ON a.mission_name = l.mission_name AND a.event_id = l.event_id
LEFT JOIN known b ON b.mission_name = l.mission_name AND b.event_id = l.linked_id
