-- uses: read_incidents
SELECT profile, bucket::INT AS bucket, count(*) / count(DISTINCT year) AS avg_count
FROM (
    SELECT
        year,
        unnest(['hour', 'weekday', 'month']) AS profile,
        unnest([hour(occurred), dayofweek(occurred) + 1, month(occurred)]) AS bucket
    FROM read_incidents
    WHERE arrested AND occurred IS NOT NULL AND year IS NOT NULL
)
GROUP BY ALL
