-- uses: weekly_cells
SELECT
    *,
    lag(incident_cnt, 1) OVER series AS lag1,
    lag(incident_cnt, 2) OVER series AS lag2,
    lag(incident_cnt, 3) OVER series AS lag3,
    lag(incident_cnt, 4) OVER series AS lag4,
    lag(incident_cnt, 5) OVER series AS lag5,
    lag(incident_cnt, 6) OVER series AS lag6,
    lag(incident_cnt, 7) OVER series AS lag7,
    lag(incident_cnt, 8) OVER series AS lag8,
    lead(incident_cnt) OVER series AS next_count
FROM weekly_cells
WINDOW series AS (PARTITION BY beat, violent ORDER BY year, week)
QUALIFY lag8 IS NOT NULL AND next_count IS NOT NULL AND complaint_cnt IS NOT NULL
