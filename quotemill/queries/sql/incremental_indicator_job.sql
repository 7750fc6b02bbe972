-- uses: consolidated_history, clean_snapshots
WITH earlier AS (
    SELECT ticker, bar_date, (high_price, low_price, close_price) AS old_bar
    FROM clean_snapshots WHERE snapshot_at < TIMESTAMP '2025-05-01'
    QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY ticker, bar_date)
), input AS (
    SELECT *, ticker AS series, bar_date AS place,
           old_bar IS DISTINCT FROM (high_price, low_price, close_price) AS touched
    FROM consolidated_history LEFT JOIN earlier USING (ticker, bar_date)
)
SELECT ticker, bar_date, close_price, ${indicator_columns},
       bool_or(touched) OVER (PARTITION BY ticker ORDER BY bar_date ROWS 49 PRECEDING) AS refreshed
FROM (${with_indicators})
