-- uses: read_incidents
SELECT
    incident_id,
    occurred AS occurred_at,
    occurred::DATE AS occurred_on,
    year,
    month(occurred)::INT AS month,
    week(occurred)::INT AS week,
    isoyear(occurred)::INT AS iso_year,
    (dayofweek(occurred) + 1)::INT AS weekday,
    hour(occurred)::INT AS hour,
    arrested AS arrest,
    violent,
    beat,
    block[1:5] AS block_prefix
FROM read_incidents
