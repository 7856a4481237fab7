-- uses: read_incidents
WITH grid AS (
    SELECT beat, block, grid_year, count(*) FILTER (year = grid_year) AS n, count(*) AS incident_cnt
    FROM read_incidents, range(2001, 2021) AS years(grid_year)
    WHERE regexp_full_match(beat, '\d+') AND block IS NOT NULL AND year BETWEEN 2001 AND 2020
    GROUP BY beat, block, grid_year
    HAVING count(*) >= 10
),
series AS (SELECT * FROM grid QUALIFY count(DISTINCT n) OVER (PARTITION BY beat, block) > 1),
pairs AS (
    SELECT a.beat, a.block, a.incident_cnt, b.block AS partner, round(corr(a.n, b.n), 9) + 0 AS pair_corr
    FROM series AS a
    JOIN series AS b ON a.beat = b.beat AND a.grid_year = b.grid_year AND a.block <> b.block
    GROUP BY ALL
)
SELECT
    beat,
    block,
    incident_cnt,
    count(*) AS candidate_cnt,
    first(partner ORDER BY pair_corr DESC, partner) AS partner_block,
    max(pair_corr) AS corr
FROM pairs
GROUP BY ALL
