-- Every bar with its numbers read from text, null where unreadable, and whether it had no null column.
SELECT
    trade_id,
    time_stamp,
    side,
    bar.profit AS profit_text,
    list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) = 33 AS complete,
    CASE WHEN regexp_full_match(bar_num, ' *[+-]?\d+ *') THEN try_cast(bar_num AS INT) END AS bar_num,
    CASE WHEN regexp_full_match(time_stamp[1:4], ' *[+-]?\d+ *') THEN time_stamp[1:4]::INT END AS year,
    CASE WHEN regexp_full_match(time_stamp[6:7], ' *[+-]?\d+ *') THEN time_stamp[6:7]::INT END AS month,
    CASE WHEN regexp_full_match(COLUMNS('profit|var'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(COLUMNS('profit|var') AS DOUBLE))
        THEN try_cast(COLUMNS('profit|var') AS DOUBLE) END
FROM trade_bars AS bar
