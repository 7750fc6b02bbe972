-- uses: indicator_table
SELECT ticker, bar_date, close_price, ${indicator_columns}
FROM indicator_table QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)
