-- uses: read_incidents
SELECT
    hour(occurred)::INT AS hour,
    count(*) AS arrest_cnt,
    count(DISTINCT year) AS year_cnt,
    arrest_cnt / year_cnt AS avg_count
FROM read_incidents
WHERE arrested AND occurred IS NOT NULL AND year IS NOT NULL
GROUP BY hour
