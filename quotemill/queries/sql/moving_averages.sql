-- uses: snapshot_indicators
SELECT ticker, snapshot_at, bar_date, ma_7, ma_14, ma_20, ma_50 FROM snapshot_indicators
