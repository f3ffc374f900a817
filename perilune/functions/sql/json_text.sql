CASE WHEN json_type(($1)) <> 'NULL' THEN CAST(json_normalize(($1)) AS VARCHAR) END
