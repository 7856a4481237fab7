-- uses: beat_year_grid
SELECT
    year::INT AS year,
    coalesce(list(beat ORDER BY beat::HUGEINT, beat) FILTER (beat IS NOT NULL), []) AS beats,
    coalesce(list(incident_cnt ORDER BY beat::HUGEINT, beat) FILTER (beat IS NOT NULL), []) AS counts
FROM range(2016, 2021) AS years(year)
LEFT JOIN beat_year_grid USING (year)
GROUP BY ALL
