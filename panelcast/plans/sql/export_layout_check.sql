WITH split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(([^,"]*|"([^"]|"")*"),)+') THEN [
            CASE WHEN field LIKE '"%' THEN field[2:-2] ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] END AS fields
    FROM incident_lines
),
judged AS (
    SELECT
        file_name,
        first_value(fields) OVER file AS titles,
        CASE WHEN row_number() OVER file = 1 THEN 'header'
            WHEN line_text = first_value(line_text) OVER file THEN 'repeated'
            WHEN fields IS NULL THEN 'broken'
            WHEN len(fields) = len(titles) THEN 'fitting'
            ELSE 'misfit' END AS verdict
    FROM split
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
)
SELECT
    file_name,
    len(titles)::INT AS header_width,
    CASE WHEN titles[4] = 'Block' AND titles[11] = 'Beat' AND titles[18] = 'Year'
        THEN if(len(titles) = 19, 'standard', 'other_width') ELSE 'unusable' END AS layout,
    count(*) FILTER (verdict = 'repeated') AS repeated_headers,
    count(*) FILTER (verdict = 'broken') AS broken_lines,
    count(*) FILTER (verdict = 'fitting') AS fitting_lines,
    count(*) FILTER (verdict = 'misfit') AS misfit_lines
FROM judged
GROUP BY file_name, titles
