-- uses: dated_requests
SELECT year(received)::INT AS year, week(received)::INT AS week, count(*) AS complaint_cnt
FROM dated_requests
GROUP BY ALL
