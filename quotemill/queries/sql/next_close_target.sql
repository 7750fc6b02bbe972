-- uses: clean_snapshots
SELECT ticker, snapshot_at, bar_date, close_price, lead(bar_date) OVER w AS target_date,
       lead(close_price) OVER w AS target
FROM clean_snapshots WINDOW w AS (PARTITION BY ticker, snapshot_at ORDER BY bar_date)
