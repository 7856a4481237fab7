-- uses: read_incidents
WITH cases AS (
    SELECT year::INT AS test_year, top_pct
    FROM range(2004, 2021) AS years(year), unnest([1, 5, 10, 25]) AS tops(top_pct)
),
blocks AS (
    SELECT test_year, top_pct, block, count(*) FILTER (year < test_year) AS past, count(*) - past AS test
    FROM cases
    JOIN read_incidents ON year BETWEEN test_year - 3 AND test_year AND block IS NOT NULL
    GROUP BY test_year, top_pct, block
),
lists AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY test_year, top_pct ORDER BY past DESC, block)
            <= ceil(top_pct * count(*) FILTER (past > 0) OVER (PARTITION BY test_year, top_pct) / 100) AS listed
    FROM blocks
)
SELECT
    test_year,
    top_pct,
    count(*) FILTER (past > 0) AS ranked_blocks,
    count(*) FILTER (listed) AS listed_blocks,
    sum(past) FILTER (listed) / nullif(sum(past), 0) AS past_share,
    coalesce(sum(test), 0)::BIGINT AS test_cnt,
    coalesce(sum(test) FILTER (listed), 0)::BIGINT AS hit_cnt,
    hit_cnt / nullif(test_cnt, 0) AS hit_rate
FROM cases
LEFT JOIN lists USING (test_year, top_pct)
GROUP BY test_year, top_pct
