-- uses: snapshot_indicators
SELECT ticker, snapshot_at, bar_date, bb_middle, bb_upper, bb_lower, bb_width FROM snapshot_indicators
