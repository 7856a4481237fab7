SELECT incident_id, nullif(COLUMNS(* EXCLUDE (incident_id)), '') FROM incidents
