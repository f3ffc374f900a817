FROM (
    SELECT
        * EXCLUDE (elements),
        CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS element_index, unnest(elements) AS e
    FROM {{event_arrays}}
)
WHERE json_type(e) = 'OBJECT'
