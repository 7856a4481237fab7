-- uses: weekly_forecast_features
SELECT segment, predictor, count(miss) AS row_cnt, avg(miss ** 2) AS mse, avg(abs(miss) / next_count) AS mape
FROM (
    SELECT
        *,
        (lag1 + lag2 + lag3 + lag4 + lag5 + lag6 + lag7 + lag8) / 8 AS lag_mean,
        next_count - if(predictor = 'last_count', incident_cnt, lag_mean) AS miss
    FROM (VALUES ('all', 0, 1), ('violent', 1, 1), ('non_violent', 0, 0)) AS segments(segment, low, high)
    CROSS JOIN (VALUES ('last_count'), ('lag_mean')) AS predictors(predictor)
    LEFT JOIN weekly_forecast_features ON violent BETWEEN low AND high
)
GROUP BY ALL
