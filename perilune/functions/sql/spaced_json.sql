array_to_string(
    list_transform(
        regexp_extract_all($1, '"(?:[^"\\]|\\.)*"|.'),
        lambda token: CASE WHEN token IN (',', ':') THEN token || ' ' ELSE token END
    ),
    ''
)
