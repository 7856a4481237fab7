-- uses: beat_weeks
WITH RECURSIVE smoothed AS (
    SELECT beat, tenths / 10 AS alpha, monday, incident_cnt::DOUBLE AS level, NULL::DOUBLE AS miss
    FROM beat_weeks, range(1, 10) AS weights(tenths)
    WHERE monday = (SELECT min(monday) FROM beat_weeks)
    UNION ALL
    SELECT later.beat, alpha, later.monday, alpha * incident_cnt + (1 - alpha) * level, incident_cnt - level
    FROM smoothed
    JOIN beat_weeks AS later ON later.beat = smoothed.beat AND later.monday = smoothed.monday + 7
)
SELECT beat, alpha, round(avg(miss * miss), 9) AS mse, round(arg_max(level, monday), 9) AS forecast
FROM smoothed
GROUP BY beat, alpha
QUALIFY row_number() OVER (PARTITION BY beat ORDER BY mse, alpha) = 1
