-- uses: clean_snapshots
SELECT * FROM clean_snapshots
QUALIFY list_count([open_price, high_price, low_price, close_price, volume, dividends, stock_splits]) = 7
    AND (capital_gains IS NOT NULL OR count(capital_gains) OVER (PARTITION BY ticker, snapshot_at) = 0)
