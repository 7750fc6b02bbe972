-- uses: clean_daily, distinct_requests
SELECT request_id, 'raw/' || r.ticker || strftime(requested_at, '_%Y%m%d-%H%M%S.csv') AS file_name, b.* EXCLUDE (ticker)
FROM distinct_requests r JOIN clean_daily b ON b.ticker = r.symbol
WHERE bar_date BETWEEN requested_at::DATE - INTERVAL 60 MONTH AND requested_at::DATE
