SELECT DISTINCT ticker, bar_date,
       if(isfinite(open_price), open_price, NULL) AS open_price,
       if(isfinite(high_price), high_price, NULL) AS high_price,
       if(isfinite(low_price), low_price, NULL) AS low_price,
       if(isfinite(close_price), close_price, NULL) AS close_price,
       volume,
       if(isfinite(dividends), dividends, NULL) AS dividends,
       if(isfinite(stock_splits), stock_splits, NULL) AS stock_splits,
       if(isfinite(capital_gains), capital_gains, NULL) AS capital_gains
FROM daily_bars
