-- uses: as_of_forecasts, clean_snapshots
SELECT f.ticker, f.snapshot_at, model_id, last_date, forecast,
       b.snapshot_at AS seen_at, bar_date AS actual_date, close_price AS actual,
       actual - forecast AS residual, actual - last_close AS naive_residual
FROM as_of_forecasts f LEFT JOIN (
    SELECT * FROM clean_snapshots WHERE close_price IS NOT NULL AND bar_date < snapshot_at::DATE
) b ON b.ticker = f.ticker AND b.snapshot_at > f.snapshot_at AND bar_date > last_date
WHERE forecast IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.ticker, f.snapshot_at ORDER BY b.snapshot_at, bar_date) = 1
