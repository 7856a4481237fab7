-- uses: dated_requests
SELECT
    request_number,
    min(received) AS first_received,
    max(received) AS last_received,
    count(*) AS row_cnt,
    count(DISTINCT received) AS day_cnt,
    first(block ORDER BY received, block NULLS LAST) AS block
FROM dated_requests
GROUP BY ALL
