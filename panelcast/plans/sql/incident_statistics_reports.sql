-- The p-value is one minus the power series of the lower incomplete gamma function.
-- uses: read_lines
WITH records AS (SELECT fields[4] AS block, fields[11] AS beat, year FROM read_lines WHERE NOT repeats_first),
prefixes AS (
    SELECT block[1:5] AS label, count(*)::DOUBLE AS value
    FROM records
    WHERE year BETWEEN 2018 AND 2020 AND block IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT beat, try_cast(beat AS HUGEINT) AS number, grid_year, count(*) FILTER (year = grid_year) AS n
    FROM records, range(2016, 2021) AS years(grid_year)
    WHERE regexp_full_match(beat, '\d+')
    GROUP BY ALL
),
pairs AS (
    SELECT a.beat || '-' || b.beat AS label, round(corr(a.n, b.n), 9) + 0 AS value
    FROM grid AS a
    JOIN grid AS b ON a.grid_year = b.grid_year AND (a.number, a.beat) < (b.number, b.beat)
    GROUP BY label
    HAVING var_pop(a.n) > 0 AND var_pop(b.n) > 0
),
years AS (
    SELECT year::VARCHAR AS label, count(*)::DOUBLE AS value FROM records WHERE year BETWEEN 2004 AND 2017 GROUP BY ALL
),
test AS (
    SELECT
        'p_value' AS label,
        CASE WHEN dof < 1 THEN NULL WHEN statistic = 0 THEN 1 WHEN statistic > 500 THEN 0 ELSE round(1 - list_sum([
            exp((dof / 2 + n) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + n + 1)) FOR n IN range(1000)
        ]), 9) + 0 END AS value
    FROM (SELECT count(*) - 1 AS dof, count(*) * var_pop(value) / avg(value) AS statistic FROM years)
)
SELECT 'blocks' AS report, row_number() OVER (ORDER BY value DESC, label) AS line_no, *
FROM prefixes
QUALIFY line_no <= 10
UNION ALL
SELECT 'correlations', row_number() OVER (ORDER BY value DESC, label), * FROM pairs
UNION ALL
SELECT 'eras', row_number() OVER (ORDER BY label), * FROM (SELECT * FROM years UNION ALL SELECT * FROM test)
