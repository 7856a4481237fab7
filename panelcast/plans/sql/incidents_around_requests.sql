-- uses: read_incidents, dated_requests
SELECT
    block,
    received AS received_on,
    request_cnt,
    count(*) FILTER (received - occurred::DATE BETWEEN 1 AND 28) AS before_cnt,
    count(*) FILTER (received = occurred::DATE) AS same_day_cnt,
    count(*) FILTER (occurred::DATE - received BETWEEN 1 AND 28) AS after_cnt
FROM (SELECT block, received, count(*) AS request_cnt FROM dated_requests WHERE block IS NOT NULL GROUP BY ALL)
LEFT JOIN read_incidents USING (block)
GROUP BY ALL
