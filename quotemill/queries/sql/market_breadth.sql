-- uses: indicator_table
SELECT bar_date, count(*) AS tickers,
       count(*) FILTER (close_price > prev) AS advancing, count(*) FILTER (close_price < prev) AS declining,
       count(*) FILTER (close_price > ma_50 + 1e-9) AS above_ma_50,
       count(*) FILTER (round(rsi, 6) > 70) AS overbought, count(*) FILTER (round(rsi, 6) < 30) AS oversold,
       avg(rsi) AS mean_rsi
FROM (SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY bar_date) AS prev FROM indicator_table)
WHERE close_price IS NOT NULL GROUP BY bar_date
