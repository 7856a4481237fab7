-- uses: read_incidents
SELECT
    if(year <= 2010, 'A', 'B') AS era,
    year,
    row_number() OVER (PARTITION BY year <= 2010 ORDER BY year)::INT AS era_position,
    count(*) AS incident_cnt
FROM read_incidents
WHERE year BETWEEN 2004 AND 2017
GROUP BY year
