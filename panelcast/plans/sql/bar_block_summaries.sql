-- uses: kept_bars
SELECT
    trade_id,
    block_index,
    count(*) AS bar_cnt,
    last(profit ORDER BY bar_num, profit) AS p_last,
    avg(profit) AS p_mean,
    min(profit) AS p_min,
    max(profit) AS p_max,
    min(profit_text) AS text_min,
    max(profit_text) AS text_max
FROM kept_bars
GROUP BY trade_id, block_index
HAVING bool_or(bar_num % 10 = 0)
