-- uses: indicator_table
WITH gaps AS (
    SELECT ticker, bar_date, close_price, unnest(['ma', 'macd', 'stochastic']) AS line_pair,
           unnest([ma_20 - ma_50, macd - macd_signal, stoch_k - stoch_d]) AS gap
    FROM indicator_table
)
SELECT ticker, line_pair, bar_date, if(gap > 0, 'up', 'down') AS direction, close_price
FROM gaps WHERE abs(gap) > 1e-9
QUALIFY sign(gap) != lag(sign(gap)) OVER (PARTITION BY ticker, line_pair ORDER BY bar_date)
