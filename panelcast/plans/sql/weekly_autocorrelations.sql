-- uses: beat_weeks
SELECT
    later.beat,
    lag_weeks,
    count(earlier.incident_cnt) AS pair_cnt,
    round(nullif(corr(later.incident_cnt, earlier.incident_cnt), 'NaN'::DOUBLE), 9) + 0 AS corr
FROM (SELECT *, unnest(range(1, 53))::INT AS lag_weeks FROM beat_weeks) AS later
LEFT JOIN beat_weeks AS earlier ON earlier.beat = later.beat AND earlier.monday = later.monday - 7 * lag_weeks
GROUP BY ALL
