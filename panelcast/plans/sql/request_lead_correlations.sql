-- uses: read_incidents, dated_requests
WITH calls AS (SELECT district, monday, count(*) AS n FROM dated_requests WHERE district IS NOT NULL GROUP BY ALL),
events AS (SELECT district, monday, count(*) AS n FROM read_incidents WHERE occurred IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT *
    FROM (SELECT district FROM calls INTERSECT SELECT district FROM events),
        (SELECT unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAYS))::DATE AS monday FROM calls),
        (SELECT unnest(range(9))::INT AS lead_weeks)
)
SELECT
    grid.district,
    lead_weeks,
    count(*) AS week_cnt,
    round(nullif(corr(coalesce(calls.n, 0), coalesce(events.n, 0)), 'NaN'::DOUBLE), 9) + 0 AS corr
FROM grid
LEFT JOIN calls ON calls.district = grid.district AND calls.monday = grid.monday
LEFT JOIN events ON events.district = grid.district AND events.monday = grid.monday + 7 * lead_weeks
GROUP BY ALL
