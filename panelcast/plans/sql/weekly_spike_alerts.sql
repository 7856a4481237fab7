-- uses: beat_weeks
SELECT
    beat,
    monday AS week_start,
    incident_cnt,
    avg(incident_cnt) OVER (PARTITION BY beat ORDER BY monday ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS baseline
FROM beat_weeks
QUALIFY incident_cnt >= 3
    AND incident_cnt > 3 * baseline
    AND monday - min(monday) FILTER (incident_cnt > 0) OVER (PARTITION BY beat) >= 56
