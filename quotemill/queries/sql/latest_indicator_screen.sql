-- uses: indicator_table
WITH latest AS (
    SELECT ticker, bar_date, close_price, ma_50, rsi, macd_histogram, stoch_k, 100 * atr / close_price AS atr_percent
    FROM indicator_table WHERE close_price > 0 AND atr IS NOT NULL
    QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)
)
SELECT *, rank() OVER (ORDER BY round(rsi, 6) DESC) AS rsi_rank,
       rank() OVER (ORDER BY round(atr_percent, 6) DESC) AS atr_rank
FROM latest
