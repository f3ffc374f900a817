CASE WHEN json_type(($1)) = 'VARCHAR' THEN json_extract_string(($1), '$') END
