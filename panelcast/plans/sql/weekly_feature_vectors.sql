-- uses: weekly_forecast_features, weekly_categories
WITH known AS (
    SELECT
        coalesce(list(category ORDER BY n DESC, category) FILTER (feature = 'beat'), []) AS beats,
        coalesce(list(category ORDER BY n DESC, category) FILTER (feature = 'year'), []) AS years,
        coalesce(list(category ORDER BY n DESC, category) FILTER (feature = 'week'), []) AS weeks
    FROM (SELECT feature, category, count(*) AS n FROM weekly_categories WHERE year <= 2016 GROUP BY ALL)
)
SELECT
    beat,
    violent,
    year,
    week,
    (len(beats) + len(years) + len(weeks) + 13)::INT AS vector_size,
    ([
        coalesce(list_position(beats, beat) - 1, len(beats)),
        coalesce(list_position(years, year::VARCHAR) - 1, len(years)) + len(beats) + 1,
        coalesce(list_position(weeks, week::VARCHAR) - 1, len(weeks)) + len(beats) + len(years) + 2
    ] || range(vector_size - 10, vector_size))::INT[] AS slots,
    [1, 1, 1, complaint_cnt, incident_cnt, lag1, lag2, lag3, lag4, lag5, lag6, lag7, lag8]::DOUBLE[] AS slot_values
FROM weekly_forecast_features, known
