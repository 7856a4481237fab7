-- Every incident with its time, stored year, flags and week read from text; null where unreadable.
SELECT
    *,
    CASE WHEN regexp_full_match(occurred_at, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]')
            AND occurred_at[7:10] <> '0000'
        THEN try_strptime(upper(occurred_at), '%m/%d/%Y %I:%M:%S %p') END AS occurred,
    date_trunc('week', occurred)::DATE AS monday,
    CASE WHEN regexp_full_match(incident_year, ' *[+-]?\d+ *') THEN try_cast(incident_year AS INT) END AS year,
    CASE WHEN regexp_matches(occurred_at, '^(0[1-9]|1[0-2])') THEN occurred_at[1:2]::INT END AS leading_month,
    CASE WHEN lower(trim(arrest, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(arrest, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS arrested,
    coalesce(primary_type IN ('HOMICIDE', 'ROBBERY', 'CRIMINAL SEXUAL ASSAULT', 'ASSAULT'), false)::INT AS violent
FROM incidents
