-- uses: bar_profit_features
SELECT
    if(bar_num % 10 = 0, 10, bar_num % 10) AS bars_since_close,
    count(*) AS row_cnt,
    avg((profit::DOUBLE - p_last) ** 2) AS last_mse,
    avg((profit::DOUBLE - p_mean) ** 2) AS mean_mse,
    avg(abs(1 - p_last / nullif(profit, 0))) AS last_mape,
    avg(abs(1 - p_mean / nullif(profit, 0))) AS mean_mape
FROM bar_profit_features
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
