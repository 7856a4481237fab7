SELECT *, NULL::BIGINT AS last_update_id
FROM incidents
WHERE incident_id NOT IN (SELECT incident_id FROM incident_updates)
UNION ALL
SELECT * EXCLUDE (update_id, published_at, withdrawn), update_id
FROM (
    SELECT *
    FROM incident_updates
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY published_at DESC, update_id DESC) = 1
)
WHERE NOT withdrawn
