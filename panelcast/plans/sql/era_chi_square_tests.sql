-- The p-value is one minus the power series of the lower incomplete gamma function.
-- uses: era_yearly_counts
WITH paired AS (
    SELECT * FROM era_yearly_counts QUALIFY count(*) FILTER (era = 'A') OVER () = count(*) FILTER (era = 'B') OVER ()
),
cells AS (
    SELECT 'uniform' AS mode, incident_cnt, avg(incident_cnt) OVER () AS expected, count(*) OVER () - 1 AS dof
    FROM era_yearly_counts
    UNION ALL
    SELECT
        'expected',
        a.incident_cnt,
        b.incident_cnt * sum(a.incident_cnt) OVER () / sum(b.incident_cnt) OVER (),
        count(*) OVER () - 1
    FROM paired AS a
    JOIN paired AS b ON a.era = 'A' AND b.era = 'B' AND a.era_position = b.era_position
    UNION ALL
    SELECT
        'independence',
        incident_cnt,
        sum(incident_cnt) OVER (PARTITION BY era) * sum(incident_cnt) OVER (PARTITION BY era_position)
            / sum(incident_cnt) OVER (),
        max(era_position) OVER () - 1
    FROM paired
),
tests AS (
    SELECT mode, sum((incident_cnt - expected) ** 2 / expected) AS statistic, dof::INT AS dof
    FROM cells
    WHERE dof >= 1
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN statistic = 0 THEN 1 WHEN statistic > 500 THEN 0 ELSE round(1 - list_sum([
        exp((dof / 2 + n) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + n + 1)) FOR n IN range(1000)
    ]), 9) + 0 END AS p_value
FROM (VALUES ('uniform'), ('expected'), ('independence')) AS modes(mode)
LEFT JOIN tests USING (mode)
