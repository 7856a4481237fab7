-- uses: read_incidents
WITH tidied AS (
    -- DuckDB maps case letter by letter, so the one common letter that becomes two is spelled out.
    SELECT
        incident_id,
        case_number,
        occurred_at,
        nullif(nullif(upper(replace(trim(block, ' '), 'ß', 'ss')), ''), 'XX') AS block,
        nullif(upper(replace(trim(primary_type, ' '), 'ß', 'ss')), '') AS primary_type,
        CASE WHEN regexp_full_match(beat, '\d{1,4}') THEN lpad(beat, 4, '0') END AS given_beat,
        coalesce(year, year(occurred))::INT AS year
    FROM read_incidents
),
usual AS (
    SELECT block, given_beat AS usual_beat
    FROM tidied
    WHERE given_beat IS NOT NULL
    GROUP BY block, given_beat
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, given_beat) = 1
)
SELECT
    incident_id,
    block,
    primary_type,
    coalesce(given_beat, usual_beat) AS beat,
    CASE WHEN given_beat IS NOT NULL THEN 'given' WHEN usual_beat IS NOT NULL THEN 'block' ELSE 'none' END
        AS beat_source,
    year,
    CASE WHEN case_number IS NOT NULL
        THEN nullif(min(incident_id) OVER (PARTITION BY case_number, occurred_at, block, primary_type), incident_id)
    END AS duplicate_of
FROM tidied
LEFT JOIN usual USING (block)
