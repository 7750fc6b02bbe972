-- uses: clean_daily
WITH input AS (
    SELECT *, ticker AS series, bar_date AS place FROM clean_daily
), periods AS (
    SELECT *, unnest([5, 10, 14, 20, 50, 200]) AS period_bars FROM (${with_indicators})
), frames AS (
    SELECT ticker, bar_date, period_bars,
           avg(gain) OVER w / coalesce(nullif(avg(loss) OVER w, 0), 1e-4) AS strength,
           avg(close_price) OVER w AS bb_middle, stddev_samp(close_price) OVER w AS sd,
           avg(true_range) OVER w AS atr, avg((high_price + low_price + close_price) / 3) OVER w AS kc_middle,
           max(high_price) OVER w - min(low_price) OVER w AS span,
           100 * (close_price - min(low_price) OVER w) / if(span = 0, 1e-4, span) AS raw_k
    FROM periods WINDOW w AS (PARTITION BY ticker, period_bars ORDER BY bar_date ROWS period_bars - 1 PRECEDING)
), smoothed AS (
    SELECT *, avg(raw_k) OVER (PARTITION BY ticker, period_bars ORDER BY bar_date ROWS 2 PRECEDING) AS stoch_k
    FROM frames
)
SELECT ticker, bar_date, period_bars, 100 - 100 / (1 + strength) AS rsi,
       bb_middle, bb_middle + 2 * sd AS bb_upper, bb_middle - 2 * sd AS bb_lower,
       atr, kc_middle, kc_middle + 2 * atr AS kc_upper, kc_middle - 2 * atr AS kc_lower, stoch_k,
       avg(stoch_k) OVER (PARTITION BY ticker, period_bars ORDER BY bar_date ROWS 2 PRECEDING) AS stoch_d
FROM smoothed
