-- uses: csv_scan
WITH input AS (SELECT *, file_name AS series, (bar_date, line_no) AS place FROM csv_scan)
SELECT file_name, line_no, ticker, bar_date, open_price, high_price, low_price, close_price, volume,
       dividends, stock_splits, capital_gains, ${indicator_columns},
       TIMESTAMP '2025-07-01' AS datatransformacao, 'TechnicalIndicators' AS fonte
FROM (${with_indicators})
