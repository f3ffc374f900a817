CASE WHEN json_type(($1)) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(($1) AS VARCHAR) AS INTEGER) END
