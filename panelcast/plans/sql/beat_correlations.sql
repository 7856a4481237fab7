-- uses: beat_year_grid
SELECT *, row_number() OVER (ORDER BY corr DESC, pair) AS rank
FROM (
    SELECT
        a.beat AS beat_a,
        b.beat AS beat_b,
        a.beat || '-' || b.beat AS pair,
        round(corr(a.incident_cnt, b.incident_cnt), 9) + 0 AS corr
    FROM beat_year_grid AS a
    JOIN beat_year_grid AS b ON a.year = b.year AND (a.beat::HUGEINT, a.beat) < (b.beat::HUGEINT, b.beat)
    GROUP BY a.beat, b.beat
    HAVING var_pop(a.incident_cnt) > 0 AND var_pop(b.incident_cnt) > 0
)
