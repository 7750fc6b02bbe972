-- uses: distinct_requests, requested_bars
SELECT request_id, ticker, if(file_name IS NULL, 'not_found', 'success') AS status, file_name,
       count(bar_date) AS bars, min(bar_date) AS first_date, max(bar_date) AS last_date
FROM distinct_requests LEFT JOIN requested_bars USING (request_id) GROUP BY ALL
