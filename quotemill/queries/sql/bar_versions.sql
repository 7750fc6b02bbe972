-- uses: clean_snapshots
WITH compared AS (
    SELECT *, (open_price, high_price, low_price, close_price, volume) AS bar,
           bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY ticker, bar_date ORDER BY snapshot_at) AS differs
    FROM clean_snapshots
), numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY ticker, bar_date ORDER BY snapshot_at) AS version_no
    FROM compared
)
SELECT ticker, bar_date, version_no, min(snapshot_at) AS valid_from,
       lead(min(snapshot_at)) OVER (PARTITION BY ticker, bar_date ORDER BY version_no) AS valid_to,
       count(*) AS snapshots, open_price, high_price, low_price, close_price, volume
FROM numbered GROUP BY ticker, bar_date, version_no, open_price, high_price, low_price, close_price, volume
