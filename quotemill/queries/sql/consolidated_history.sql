-- uses: clean_snapshots
SELECT ticker, bar_date, snapshot_at, min(snapshot_at) OVER w AS first_seen_at, count(*) OVER w AS snapshots,
       open_price, high_price, low_price, close_price, volume
FROM clean_snapshots WINDOW w AS (PARTITION BY ticker, bar_date) QUALIFY snapshot_at = max(snapshot_at) OVER w
