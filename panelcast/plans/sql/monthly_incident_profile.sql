-- uses: read_incidents
SELECT leading_month AS month, count(*) / count(DISTINCT year) AS avg_count
FROM read_incidents
WHERE leading_month IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
