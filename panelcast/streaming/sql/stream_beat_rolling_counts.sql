-- uses: read_incidents
SELECT
    beat,
    monday - 7 * weeks_back::INT AS window_start,
    count(*) AS incident_cnt,
    count(*) FILTER (violent = 1) AS violent_cnt
FROM read_incidents, range(8) AS windows(weeks_back)
WHERE beat IS NOT NULL AND occurred IS NOT NULL
GROUP BY ALL
