-- uses: bar_block_summaries
SELECT * EXCLUDE (text_min, text_max) FROM bar_block_summaries
