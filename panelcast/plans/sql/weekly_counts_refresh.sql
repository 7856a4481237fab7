-- A full recount before and after the feed.
-- uses: incident_upsert
SELECT beat, violent, year, week, count(*) FILTER (NOT is_new) AS old_cnt, count(*) FILTER (is_new) AS new_cnt
FROM (
    SELECT
        is_new,
        beat,
        coalesce(primary_type IN ('HOMICIDE', 'ROBBERY', 'CRIMINAL SEXUAL ASSAULT', 'ASSAULT'), false)::INT AS violent,
        try_cast(incident_year AS INT) AS year,
        week(try_strptime(upper(occurred_at), '%m/%d/%Y %I:%M:%S %p'))::INT AS week
    FROM (SELECT *, false AS is_new FROM incidents UNION ALL BY NAME SELECT *, true AS is_new FROM incident_upsert)
    WHERE regexp_full_match(incident_year, ' *[+-]?\d+ *')
        AND regexp_full_match(occurred_at, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]')
        AND occurred_at[7:10] <> '0000'
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY beat, violent, year, week
HAVING old_cnt <> new_cnt
