-- The complete bars with a readable number and profit, each with its ten-bar block.
-- uses: read_bars
SELECT *, trunc((bar_num::BIGINT - 1) / 10)::INT AS block_index
FROM read_bars
WHERE complete AND bar_num IS NOT NULL AND profit IS NOT NULL
