-- uses: read_incidents
SELECT *, avg_count / avg(avg_count) OVER (PARTITION BY beat) AS seasonal_index
FROM (
    SELECT beat, leading_month AS month, count(DISTINCT year) AS year_cnt, count(*) / count(DISTINCT year) AS avg_count
    FROM read_incidents
    WHERE beat IS NOT NULL AND leading_month IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
