-- One profit per trade and bar number: the greatest, if the bar is repeated.
-- uses: kept_bars
SELECT trade_id, bar_num, max(profit) AS profit FROM kept_bars GROUP BY ALL
