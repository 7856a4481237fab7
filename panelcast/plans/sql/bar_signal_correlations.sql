-- uses: read_bars
WITH measures AS (
    SELECT name, row_number() OVER (ORDER BY name) AS place
    FROM (
        SELECT 'profit' AS name
        UNION ALL
        SELECT 'var' || i || j FROM range(1, 9) AS firsts(i), range(1, 9) AS seconds(j) WHERE i < j
    )
),
used AS (
    SELECT list_value(*COLUMNS('^(profit|var\d\d)$')) AS amounts
    FROM read_bars
    WHERE complete AND COLUMNS('^(profit|var\d\d)$') IS NOT NULL
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(amounts) AS row_cnt,
    round(nullif(corr(amounts[a.place], amounts[b.place]), 'NaN'::DOUBLE), 9) + 0 AS corr
FROM measures AS a
JOIN measures AS b ON a.name < b.name
LEFT JOIN used ON true
GROUP BY ALL
