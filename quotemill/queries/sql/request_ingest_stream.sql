-- uses: ingest_job, distinct_requests
SELECT file_name, ticker, count(*) AS requests, min(requested_at) AS first_requested_at, bars, first_date, last_date
FROM ingest_job JOIN distinct_requests USING (request_id, ticker) WHERE file_name IS NOT NULL GROUP BY ALL
