SELECT
    case_number,
    count(*) AS record_cnt,
    min(incident_id) AS first_incident_id,
    count(DISTINCT [occurred_at, block, primary_type, beat]) AS version_cnt
FROM incidents
WHERE case_number IS NOT NULL
GROUP BY case_number
HAVING record_cnt >= 2
