-- uses: read_incidents
WITH RECURSIVE cells AS (
    SELECT x // 500 AS cell_x, y // 500 AS cell_y, count(*) AS incident_cnt
    FROM (
        SELECT try_cast(x_coordinate AS INT) AS x, try_cast(y_coordinate AS INT) AS y
        FROM read_incidents
        WHERE year BETWEEN 2018 AND 2020 AND regexp_full_match(COLUMNS('_coordinate'), ' *[+-]?\d+ *')
    )
    WHERE x > 0 AND y > 0
    GROUP BY ALL
),
hot AS (SELECT * FROM cells WHERE incident_cnt >= 2 * (SELECT avg(incident_cnt) FROM cells)),
reached AS (
    SELECT cell_x, cell_y, cell_x AS x, cell_y AS y FROM hot
    UNION
    SELECT reached.cell_x, reached.cell_y, hot.cell_x, hot.cell_y
    FROM reached
    JOIN hot ON hot.cell_x BETWEEN x - 1 AND x + 1 AND hot.cell_y BETWEEN y - 1 AND y + 1
)
SELECT
    hot.*,
    first_cell[1] AS cluster_x,
    first_cell[2] AS cluster_y,
    count(*) OVER (PARTITION BY first_cell) AS cluster_cells,
    sum(incident_cnt) OVER (PARTITION BY first_cell)::BIGINT AS cluster_incidents
FROM hot
JOIN (SELECT cell_x, cell_y, min([x, y]) AS first_cell FROM reached GROUP BY ALL) USING (cell_x, cell_y)
