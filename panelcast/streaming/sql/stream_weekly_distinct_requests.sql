-- uses: dated_requests
SELECT year(received)::INT AS year, week(received)::INT AS week, count(DISTINCT (request_number, received)) AS call_cnt
FROM dated_requests
GROUP BY ALL
