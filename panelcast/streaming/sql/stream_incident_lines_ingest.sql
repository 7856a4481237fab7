-- uses: read_lines
SELECT
    file_name,
    count(*) FILTER (line_text LIKE 'ID,%') AS header_cnt,
    count(*) FILTER (has_id) AS loaded_cnt,
    count(*) - header_cnt - loaded_cnt AS rejected_cnt,
    max(occurred) FILTER (has_id) AS last_occurred_at
FROM read_lines
GROUP BY file_name
