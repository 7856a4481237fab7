-- uses: folds, fold_rows
SELECT train_year, train_month, feature, round(COLUMNS('_mean|_sd|shift'), 9) + 0
FROM (
    SELECT
        train_year,
        train_month,
        feature,
        avg(value) FILTER (NOT is_test) AS train_mean,
        avg(value) FILTER (is_test) AS test_mean,
        stddev_samp(value) FILTER (NOT is_test) AS train_sd,
        (test_mean - train_mean) / nullif(train_sd, 0) AS shift
    FROM (SELECT * FROM folds LEFT JOIN fold_rows USING (train_year, train_month))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^(var|p_|profit)')))
    GROUP BY train_year, train_month, feature
)
