-- uses: read_incidents
SELECT beat, grid_year::INT AS year, count(*) FILTER (read_incidents.year = grid_year) AS incident_cnt
FROM read_incidents, range(2016, 2021) AS years(grid_year)
WHERE regexp_full_match(beat, '\d+')
GROUP BY beat, grid_year
