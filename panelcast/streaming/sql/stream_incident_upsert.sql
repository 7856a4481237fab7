-- uses: incident_upsert
SELECT * FROM incident_upsert
