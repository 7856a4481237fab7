-- The 16 walk-forward folds.
SELECT year::INT AS train_year, train_month, first_month, (year + years_on)::INT AS test_year, test_month
FROM range(2008, 2016) AS years(year),
    (VALUES ('1-6', 1, 0, 7), ('7-12', 7, 1, 1)) AS halves(train_month, first_month, years_on, test_month)
