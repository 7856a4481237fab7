-- The service requests that have a number and a readable date.
SELECT *, try_strptime(received_date, '%m/%d/%Y')::DATE AS received, date_trunc('week', received)::DATE AS monday
FROM service_requests
WHERE request_number IS NOT NULL
    AND regexp_full_match(received_date, '\d\d/\d\d/\d{4}')
    AND received_date[7:10] <> '0000'
    AND received IS NOT NULL
