-- uses: incident_upsert
WITH states AS (
    SELECT
        state,
        block,
        CASE WHEN regexp_full_match(incident_year, ' *[+-]?\d+ *') THEN try_cast(incident_year AS INT) END AS year,
        CASE WHEN regexp_matches(occurred_at, '^(0[1-9]|1[0-2])') THEN occurred_at[1:2]::INT END AS month,
        CASE WHEN lower(trim(arrest, ' ')) IN ('true', 't', 'yes', 'y', '1')
                AND regexp_full_match(occurred_at, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]')
                AND occurred_at[7:10] <> '0000'
            THEN try_strptime(upper(occurred_at), '%m/%d/%Y %I:%M:%S %p') END AS arrested_at
    FROM (
        SELECT 'old' AS state, * FROM incidents
        UNION ALL
        SELECT 'new', * EXCLUDE (last_update_id) FROM incident_upsert
    )
),
buckets AS (
    SELECT
        state,
        year,
        unnest(['monthly', 'arrest_hour', 'arrest_weekday', 'arrest_month']) AS report,
        unnest([month, hour(arrested_at), dayofweek(arrested_at) + 1, month(arrested_at)])::VARCHAR AS label
    FROM states
),
figures AS (
    SELECT state, report, label, count(*) / count(DISTINCT year) AS value
    FROM buckets
    WHERE label IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT state, 'blocks', block[1:5] AS prefix, count(*)
    FROM states
    WHERE year BETWEEN 2018 AND 2020 AND block IS NOT NULL
    GROUP BY state, prefix
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, prefix) <= 10
    UNION ALL
    SELECT state, 'eras', year::VARCHAR, count(*) FROM states WHERE year BETWEEN 2004 AND 2017 GROUP BY state, year
)
SELECT report, label, max(value) FILTER (state = 'old') AS old_value, max(value) FILTER (state = 'new') AS new_value
FROM figures
GROUP BY ALL
