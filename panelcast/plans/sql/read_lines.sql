-- Every export line with its 19 fields, numbered from 1, if it is well-formed.
SELECT
    *,
    line_text = (SELECT arg_min(line_text, line_id) FROM incident_lines) AS repeats_first,
    CASE WHEN regexp_full_match(line_text || ',', '(([^,"]*|"([^"]|"")*"),){19}') THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] END AS fields,
    coalesce(regexp_full_match(fields[1], '\d{1,18}'), false) AS has_id,
    CASE WHEN regexp_full_match(fields[3], '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]')
            AND fields[3][7:10] <> '0000'
        THEN try_strptime(upper(fields[3]), '%m/%d/%Y %I:%M:%S %p') END AS occurred,
    CASE WHEN regexp_full_match(fields[18], ' *[+-]?\d+ *') THEN try_cast(fields[18] AS INT) END AS year
FROM incident_lines
