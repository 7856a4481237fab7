-- The profit features without a null, once for the fold that they train and once for the fold that they test.
-- uses: folds, bar_profit_features
SELECT train_year, train_month, year = test_year AND month = test_month AS is_test, features.*
FROM (SELECT * FROM bar_profit_features WHERE COLUMNS(*) IS NOT NULL) AS features
JOIN folds
    ON year = train_year AND month BETWEEN first_month AND first_month + 5 OR year = test_year AND month = test_month
