-- uses: kept_bars
WITH marks AS (
    SELECT trade_id, try_cast(time_stamp[1:10] AS DATE) AS day, last(profit ORDER BY bar_num, profit) AS mark
    FROM kept_bars
    WHERE regexp_matches(time_stamp, '^\d{4}-\d\d-\d\d') AND time_stamp[1:4] <> '0000' AND day IS NOT NULL
    GROUP BY trade_id, day
),
standing AS (
    SELECT
        book_date,
        arg_max(mark, day) FILTER (day <= book_date) AS mark,
        book_date BETWEEN min(day) AND max(day) AS is_open
    FROM (SELECT DISTINCT day AS book_date FROM marks), marks
    GROUP BY book_date, trade_id
),
totals AS (
    SELECT book_date, count(*) FILTER (is_open) AS open_trades, sum(mark::DECIMAL(38, 9)) AS total
    FROM standing
    GROUP BY book_date
)
SELECT
    book_date,
    open_trades,
    round(total - lag(total, 1, 0) OVER so_far, 4)::DOUBLE AS day_profit,
    round(total, 4)::DOUBLE AS total_profit,
    round(greatest(max(total) OVER so_far, 0) - total, 4)::DOUBLE AS drawdown
FROM totals
WINDOW so_far AS (ORDER BY book_date)
