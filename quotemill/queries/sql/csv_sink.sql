-- uses: latest_snapshot, price_history
SELECT * EXCLUDE (dividends, stock_splits, capital_gains), 'provider' AS origin FROM price_history
UNION ALL
SELECT * EXCLUDE (snapshot_at), 'archive' FROM latest_snapshot WHERE ticker NOT IN (SELECT ticker FROM price_history)
