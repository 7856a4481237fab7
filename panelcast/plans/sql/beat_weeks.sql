-- A count, 0 if quiet, for every beat and every week from the first to the last with an incident.
-- uses: read_incidents
WITH dated AS (SELECT * FROM read_incidents WHERE beat IS NOT NULL AND occurred IS NOT NULL),
calendar AS (SELECT unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAYS))::DATE AS monday FROM dated)
SELECT beat, monday, count(incident_id) AS incident_cnt, count(*) FILTER (violent = 1) AS violent_cnt
FROM (SELECT DISTINCT beat FROM dated)
CROSS JOIN calendar
LEFT JOIN dated USING (beat, monday)
GROUP BY ALL
