-- uses: clean_snapshots
SELECT ticker, bar_date, snapshot_at, open_price, high_price, low_price, close_price, volume
FROM clean_snapshots QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY ticker)
