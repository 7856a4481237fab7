-- The incident count of every weekly cell that has one, with the city's request count of that week.
-- uses: read_incidents, weekly_request_counts
SELECT *
FROM (
    SELECT beat, violent, year, week(occurred)::INT AS week, count(*) AS incident_cnt
    FROM read_incidents
    WHERE beat IS NOT NULL AND year IS NOT NULL AND occurred IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN weekly_request_counts USING (year, week)
