CASE WHEN regexp_full_match($1, '[ABCMX]\d{1,2}\.\d') THEN
    CAST(CAST(substr($1, 2) AS DECIMAL(18, 1)) * [10, 100, 1000, 10000, 100000][instr('ABCMX', left($1, 1))] AS BIGINT)
END
