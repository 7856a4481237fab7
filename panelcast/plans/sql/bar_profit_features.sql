-- uses: kept_bars, bar_block_summaries
SELECT
    bar.trade_id,
    bar_num,
    year,
    month,
    try_cast(trunc(COLUMNS('^(var|p_)')) AS INT),
    try_cast(trunc(profit) AS INT) AS profit
FROM kept_bars AS bar
LEFT JOIN bar_block_summaries AS previous
    ON previous.trade_id = bar.trade_id AND previous.block_index = bar.block_index - 1
WHERE bar_num > 10
