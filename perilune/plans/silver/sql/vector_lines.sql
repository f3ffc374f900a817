WITH texts AS (
    SELECT *, coalesce({{json_string(document -> 'result')}}, response_body) AS text
    FROM (SELECT *, {{valid_json(response_body)}} AS document FROM raw_vector_responses)
    WHERE response_status_code = 200
        AND contains(response_body, '$$SOE') AND NOT contains(response_body, 'INPUT ERROR')
), blocks AS (
    SELECT *, regexp_split_to_array(text[instr(text, '$$SOE') + 5 : instr(text, '$$EOE') - 1], '\r\n|\r|\n') AS lines
    FROM texts
    WHERE instr(text, '$$SOE') BETWEEN 1 AND instr(text, '$$EOE')
), lines AS (
    SELECT
        ingestion_run_id, response_hash, ingested_at, mission_name,
        CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_number, unnest(lines) AS line_text
    FROM blocks
), fields AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(line_text, '[0-9.]+') AS DOUBLE) AS julian_date,
        timezone('UTC', try_strptime(
            regexp_extract(line_text, 'A\.D\.\s*(\S+\s+\d\d:\d\d:[0-5]\d\.\d{1,6})\s*,', 1), '%Y-%b-%d %H:%M:%S.%f'
        )) AS observed_at,
        list_transform(
            string_split(regexp_replace(line_text, '\s', '', 'g'), ',')[3:8], lambda field: TRY_CAST(field AS DOUBLE)
        ) AS state
    FROM lines
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(line_text, '\s*') THEN 'blank'
        WHEN NOT regexp_full_match(
            line_text,
            '\s*\d+\.\d+\s*,\s*A\.D\.\s*\d{4}-[A-Za-z]{3}-\d\d\s+[0-9:.]+(\s*,\s*[+-]?[0-9.]+E[+-]\d+){6}\s*,?\s*'
        ) THEN 'layout'
        WHEN observed_at IS NULL THEN 'bad_time'
        WHEN len(list_filter(state, lambda number: isfinite(number))) < 6 THEN 'bad_number'
        ELSE 'valid'
    END AS verdict
FROM fields
