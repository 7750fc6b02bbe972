-- uses: snapshot_indicators
SELECT *, kc_middle + 2 * atr AS kc_upper, kc_middle - 2 * atr AS kc_lower
FROM (
    SELECT ticker, snapshot_at, bar_date,
           avg(true_range) OVER (PARTITION BY series ORDER BY place ROWS 19 PRECEDING) AS atr, kc_middle
    FROM snapshot_indicators
)
