CASE WHEN regexp_full_match($1, ' *[0-9]{3} *') THEN CAST($1 AS INTEGER) END
