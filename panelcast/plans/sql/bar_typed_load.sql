-- uses: read_bars
SELECT
    period,
    status,
    count(*) AS bar_cnt,
    count(DISTINCT trade_id) AS trade_cnt,
    sum(try_cast(trunc(profit) AS INT)) FILTER (status = 'loaded')::BIGINT AS profit_sum,
    sum(28 - list_count(signals)) FILTER (status = 'loaded')::BIGINT AS null_signals
FROM (
    SELECT
        trade_id,
        profit,
        list_value(*COLUMNS('^var')) AS signals,
        CASE WHEN regexp_matches(time_stamp, '^\d{4}-\d\d') THEN time_stamp[1:7] ELSE 'unknown' END AS period,
        CASE WHEN NOT complete THEN 'incomplete'
            WHEN bar_num IS NULL OR profit IS NULL THEN 'unreadable'
            ELSE 'loaded' END AS status
    FROM read_bars
)
GROUP BY ALL
