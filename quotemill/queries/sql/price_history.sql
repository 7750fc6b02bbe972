-- uses: clean_daily, distinct_requests
SELECT * FROM clean_daily
WHERE bar_date BETWEEN DATE '2020-06-30' AND DATE '2025-06-30' AND ticker IN (SELECT symbol FROM distinct_requests)
