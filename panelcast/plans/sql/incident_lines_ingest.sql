-- uses: read_lines
SELECT
    line_id,
    CASE WHEN repeats_first THEN 'header' WHEN fields IS NULL THEN 'malformed' WHEN has_id THEN 'ok' ELSE 'bad_id' END
        AS status,
    loaded.* EXCLUDE (line_id)
FROM read_lines
LEFT JOIN (
    SELECT
        line_id,
        try_cast(fields[1] AS BIGINT) AS incident_id,
        occurred AS occurred_at,
        fields[4] AS block,
        fields[6] AS primary_type,
        fields[7] AS description,
        CASE WHEN lower(trim(fields[9], ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(fields[9], ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS arrest,
        fields[11] AS beat,
        year
    FROM read_lines
    WHERE has_id AND NOT repeats_first
) AS loaded USING (line_id)
