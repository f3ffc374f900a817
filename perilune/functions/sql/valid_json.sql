CASE WHEN json_valid($1) THEN CAST($1 AS JSON) END
