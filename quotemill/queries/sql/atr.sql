-- uses: snapshot_indicators
SELECT ticker, snapshot_at, bar_date, true_range, atr FROM snapshot_indicators
