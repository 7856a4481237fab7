-- uses: folds, fold_rows
SELECT
    train_year,
    train_month,
    test_year,
    test_month,
    count(*) FILTER (NOT is_test) AS train_rows,
    count(*) FILTER (is_test) AS test_rows,
    count(DISTINCT trade_id) FILTER (NOT is_test) AS train_trades,
    count(DISTINCT trade_id) FILTER (is_test) AS test_trades,
    train_trades + test_trades - count(DISTINCT trade_id) AS shared_trades
FROM folds
LEFT JOIN fold_rows USING (train_year, train_month)
GROUP BY train_year, train_month, test_year, test_month
