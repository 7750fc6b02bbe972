-- uses: clean_snapshots
SELECT ticker, snapshot_at, bar_date, row_number() OVER w AS bar_no, lag(bar_date) OVER w AS previous_date, close_price
FROM clean_snapshots WINDOW w AS (PARTITION BY ticker, snapshot_at ORDER BY bar_date)
