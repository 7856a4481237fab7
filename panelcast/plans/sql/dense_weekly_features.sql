-- uses: beat_weeks, dated_requests
SELECT
    beat,
    violent,
    monday AS week_start,
    isoyear(monday)::INT AS iso_year,
    week(monday)::INT AS week,
    n AS incident_cnt,
    coalesce(calls, 0) AS complaint_cnt,
    lag(n, 1) OVER series AS lag1,
    lag(n, 2) OVER series AS lag2,
    lag(n, 3) OVER series AS lag3,
    lag(n, 4) OVER series AS lag4,
    lag(n, 5) OVER series AS lag5,
    lag(n, 6) OVER series AS lag6,
    lag(n, 7) OVER series AS lag7,
    lag(n, 8) OVER series AS lag8,
    lead(n) OVER series AS next_count
FROM (
    SELECT beat, monday, unnest([0, 1]) AS violent, unnest([incident_cnt - violent_cnt, violent_cnt]) AS n
    FROM beat_weeks
)
LEFT JOIN (SELECT monday, count(*) AS calls FROM dated_requests GROUP BY ALL) USING (monday)
WINDOW series AS (PARTITION BY beat, violent ORDER BY monday)
QUALIFY lag8 IS NOT NULL AND next_count IS NOT NULL
