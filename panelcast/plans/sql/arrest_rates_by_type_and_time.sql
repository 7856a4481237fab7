-- uses: read_incidents
SELECT
    primary_type,
    (dayofweek(occurred) + 1)::INT AS weekday,
    hour(occurred)::INT AS hour,
    count(*) AS incident_cnt,
    count(*) FILTER (arrested) AS arrest_cnt,
    avg(arrested::INT) AS arrest_rate,
    type_rate
FROM (
    SELECT *, avg(arrested::INT) OVER (PARTITION BY primary_type) AS type_rate
    FROM read_incidents
    WHERE primary_type IS NOT NULL AND occurred IS NOT NULL AND arrested IS NOT NULL
)
GROUP BY ALL
