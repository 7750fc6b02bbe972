-- uses: snapshot_indicators
SELECT ticker, snapshot_at, bar_date, macd, macd_signal, macd_histogram FROM snapshot_indicators
