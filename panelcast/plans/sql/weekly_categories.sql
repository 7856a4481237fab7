-- Every forecast row three times: with its beat, its year and its week as a text category.
-- uses: weekly_forecast_features
SELECT *, unnest(['beat', 'year', 'week']) AS feature, unnest([beat, year::VARCHAR, week::VARCHAR]) AS category
FROM weekly_forecast_features
