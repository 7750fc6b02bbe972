-- The 18 indicators and their intermediate values, for rows that have a series and a place in it.
WITH moves AS (
    SELECT *, lag(close_price) OVER (PARTITION BY series ORDER BY place) AS prev,
           if(close_price > prev, close_price - prev, 0) AS gain,
           if(close_price < prev, prev - close_price, 0) AS loss,
           if(low_price - prev IS NULL, NULL,
              greatest(high_price - low_price, abs(high_price - prev), abs(low_price - prev))) AS true_range
    FROM input
), means AS (
    SELECT *, avg(close_price) OVER (w ROWS 6 PRECEDING) AS ma_7,
           avg(close_price) OVER (w ROWS 13 PRECEDING) AS ma_14,
           avg(close_price) OVER (w ROWS 19 PRECEDING) AS ma_20,
           avg(close_price) OVER (w ROWS 49 PRECEDING) AS ma_50,
           avg(close_price) OVER (w ROWS 11 PRECEDING) - avg(close_price) OVER (w ROWS 25 PRECEDING) AS macd,
           avg(gain) OVER (w ROWS 13 PRECEDING) AS mean_gain,
           avg(loss) OVER (w ROWS 13 PRECEDING) AS mean_loss,
           stddev_samp(close_price) OVER (w ROWS 19 PRECEDING) AS deviation,
           avg(true_range) OVER (w ROWS 13 PRECEDING) AS atr,
           avg((high_price + low_price + close_price) / 3) OVER (w ROWS 19 PRECEDING) AS kc_middle,
           min(low_price) OVER (w ROWS 13 PRECEDING) AS lowest_low,
           max(high_price) OVER (w ROWS 13 PRECEDING) AS highest_high
    FROM moves WINDOW w AS (PARTITION BY series ORDER BY place)
), smoothed AS (
    SELECT *, avg(macd) OVER (w ROWS 8 PRECEDING) AS macd_signal,
           avg(100 * (close_price - lowest_low) / if(highest_high = lowest_low, 1e-4, highest_high - lowest_low))
               OVER (w ROWS 2 PRECEDING) AS stoch_k
    FROM means WINDOW w AS (PARTITION BY series ORDER BY place)
)
SELECT *, 100 - 100 / (1 + mean_gain / coalesce(nullif(mean_loss, 0), 1e-4)) AS rsi,
       macd - macd_signal AS macd_histogram,
       ma_20 AS bb_middle, ma_20 + 2 * deviation AS bb_upper, ma_20 - 2 * deviation AS bb_lower,
       bb_upper - bb_lower AS bb_width,
       kc_middle + 2 * atr AS kc_upper, kc_middle - 2 * atr AS kc_lower,
       avg(stoch_k) OVER (PARTITION BY series ORDER BY place ROWS 2 PRECEDING) AS stoch_d
FROM smoothed
