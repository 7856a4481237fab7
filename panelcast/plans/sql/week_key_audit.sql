-- uses: read_incidents
SELECT
    year,
    count(*) AS incident_cnt,
    count(*) FILTER (year NOT IN (year(occurred), isoyear(occurred))) AS wrong_year_cnt,
    count(*) FILTER (year = year(occurred) AND year <> isoyear(occurred)) AS year_edge_cnt,
    (wrong_year_cnt + year_edge_cnt) / incident_cnt AS misplaced_share
FROM read_incidents
WHERE beat IS NOT NULL AND year IS NOT NULL AND occurred IS NOT NULL
GROUP BY year
