-- uses: snapshot_indicators
SELECT ticker, snapshot_at, bar_date, gain, loss, rsi FROM snapshot_indicators
