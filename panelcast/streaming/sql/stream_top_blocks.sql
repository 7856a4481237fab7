-- uses: read_incidents
SELECT
    year,
    row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, block)::INT AS rank,
    block,
    count(*) AS incident_cnt
FROM read_incidents
WHERE year IS NOT NULL AND block IS NOT NULL
GROUP BY year, block
QUALIFY rank <= 10
