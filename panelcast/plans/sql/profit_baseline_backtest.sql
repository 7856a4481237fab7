-- uses: folds, fold_rows
SELECT *, avg(mape) OVER () AS avg_mape, min(mape) OVER () AS min_mape, max(mape) OVER () AS max_mape
FROM (
    SELECT train_year, train_month, count(profit) AS scored_rows, avg(abs((profit::DOUBLE - p_last) / profit)) AS mape
    FROM folds
    LEFT JOIN (SELECT * FROM fold_rows WHERE is_test AND profit <> 0) USING (train_year, train_month)
    GROUP BY ALL
)
