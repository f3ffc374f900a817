SELECT
    member_name,
    array_to_string(
        list_transform(
            regexp_extract_all({{spaced_json(compact)}}, '\\u....|\\.|.'),
            lambda piece: CASE
                WHEN starts_with(piece, '\u') THEN lower(piece)
                WHEN unicode(piece) < 127 THEN piece
                WHEN unicode(piece) < 65536 THEN printf('\u%04x', unicode(piece))
                ELSE printf('\u%04x\u%04x', 55232 + unicode(piece) // 1024, 56320 + unicode(piece) % 1024)
            END
        ),
        ''
    ) AS canonical_json,
    count(*) AS occurrences
FROM (SELECT member_name, {{json_text(value)}} AS compact FROM {{event_members}})
WHERE member_name IN ('instruments', 'linkedEvents', 'sentNotifications') AND compact IS NOT NULL
GROUP BY member_name, compact
