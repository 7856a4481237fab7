-- uses: read_bars
SELECT
    trade_id,
    count(*) AS row_cnt,
    count(*) FILTER (kept) AS kept_cnt,
    coalesce(max(number), 0) AS last_bar,
    last_bar - count(DISTINCT number) AS missing_bars,
    last_bar // 10 - count(DISTINCT number) FILTER (number % 10 = 0) AS missing_closers,
    count(DISTINCT number) FILTER (copies > 1) AS repeated_bars,
    count(DISTINCT number) FILTER (profits > 1) AS conflicting_bars
FROM (
    SELECT *, count(*) OVER same_bar AS copies, count(DISTINCT profit) OVER same_bar AS profits
    FROM (
        SELECT
            trade_id,
            profit,
            complete AND bar_num IS NOT NULL AND profit IS NOT NULL AS kept,
            CASE WHEN kept AND bar_num >= 1 THEN bar_num END AS number
        FROM read_bars
    )
    WINDOW same_bar AS (PARTITION BY trade_id, number)
)
WHERE trade_id IS NOT NULL
GROUP BY trade_id
