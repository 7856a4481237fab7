-- uses: profit_paths
SELECT
    trade_id,
    count(*) AS bar_cnt,
    arg_max(profit, bar_num) AS final_profit,
    min(profit) AS min_profit,
    max(profit) AS max_profit,
    first(bar_num ORDER BY profit DESC, bar_num) AS peak_bar,
    max(peak_so_far - profit) AS max_drawdown
FROM (SELECT *, max(profit) OVER (PARTITION BY trade_id ORDER BY bar_num) AS peak_so_far FROM profit_paths)
GROUP BY ALL
