CASE WHEN regexp_full_match(
    $1, '\s*\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?\s*'
) THEN timezone(
    'UTC',
    TRY_CAST(regexp_extract($1, '\d{4}-\d\d-\d\d(T[0-9:.]+)?') AS TIMESTAMP)
    - coalesce(TRY_CAST(ltrim(regexp_extract($1, '[+-]\d\d:\d\d'), '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
) END
