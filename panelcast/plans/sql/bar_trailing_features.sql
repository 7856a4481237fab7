-- uses: profit_paths
SELECT
    bar.trade_id,
    bar.bar_num,
    bar.profit,
    count(earlier.profit) AS history_cnt,
    arg_max(earlier.profit, earlier.bar_num) AS p_last,
    avg(earlier.profit) AS p_mean,
    min(earlier.profit) AS p_min,
    max(earlier.profit) AS p_max
FROM (SELECT *, unnest(range(1, 11)) AS steps_back FROM profit_paths WHERE bar_num > 10) AS bar
LEFT JOIN profit_paths AS earlier ON earlier.trade_id = bar.trade_id AND earlier.bar_num = bar.bar_num - steps_back
GROUP BY ALL
