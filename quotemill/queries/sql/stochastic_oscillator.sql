-- uses: snapshot_indicators
SELECT ticker, snapshot_at, bar_date, lowest_low, highest_high, stoch_k, stoch_d FROM snapshot_indicators
