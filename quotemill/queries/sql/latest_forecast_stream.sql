-- uses: file_arrival_stream, tag_ticker
SELECT ticker, file_name, snapshot_at, bar_date, close_price, predicted_next_day_price AS forecast
FROM file_arrival_stream JOIN tag_ticker USING (file_name, line_no, bar_date) WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY (snapshot_at, file_name, bar_date, line_no) DESC) = 1
