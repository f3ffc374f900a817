SELECT *, json_extract(e, '$."' || member_name || '"') AS value
FROM (SELECT *, unnest(json_keys(e)) AS member_name FROM {{event_objects}})
