-- uses: kept_bars, folds
WITH usable AS (
    SELECT trade_id, bar_num, year * 12 + month AS period, try_cast(trunc(profit) AS INT) AS whole_profit
    FROM kept_bars
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND whole_profit IS NOT NULL
),
rules AS (SELECT * FROM unnest([5, 10, 20, 40]) AS losses(stop_loss), unnest([5, 10, 20, 40]) AS gains(take_profit)),
yields AS (
    SELECT
        stop_loss,
        take_profit,
        min(first_period) AS starts,
        max(last_period) AS ends,
        arg_max(profit, bar_num) AS held,
        coalesce(arg_min(profit, bar_num) FILTER (profit <= -stop_loss OR profit >= take_profit), held) AS ruled
    FROM rules, (
        SELECT trade_id, bar_num, max(whole_profit) AS profit, min(period) AS first_period, max(period) AS last_period
        FROM usable
        GROUP BY ALL
    )
    GROUP BY trade_id, stop_loss, take_profit
),
sides AS (
    SELECT
        *,
        ends - (train_year * 12 + first_month) BETWEEN 0 AND 5 AS trains,
        starts = test_year * 12 + test_month AS tests
    FROM (SELECT * FROM folds, rules)
    LEFT JOIN yields USING (stop_loss, take_profit)
)
SELECT
    train_year,
    train_month,
    count(*) FILTER (trains) AS train_trades,
    count(*) FILTER (tests) AS test_trades,
    stop_loss,
    take_profit,
    coalesce(sum(ruled) FILTER (trains), 0)::BIGINT AS train_profit,
    coalesce(sum(ruled) FILTER (tests), 0)::BIGINT AS test_profit,
    coalesce(sum(held) FILTER (tests), 0)::BIGINT AS hold_profit
FROM sides
GROUP BY train_year, train_month, stop_loss, take_profit
QUALIFY row_number() OVER (PARTITION BY train_year, train_month ORDER BY train_profit DESC, stop_loss, take_profit) = 1
