-- uses: raw_lines
WITH accepted AS (
    SELECT *, list_transform(fields, lambda f: if(
        regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(f AS DOUBLE)),
        try_cast(f AS DOUBLE), NULL)) AS numbers
    FROM raw_lines WHERE line_no > 1 AND bar_date IS NOT NULL
)
SELECT file_name, line_no, nullif(fields[list_position(header, 'Ticker')], '') AS ticker, bar_date,
       numbers[list_position(header, 'Open')] AS open_price, numbers[list_position(header, 'High')] AS high_price,
       numbers[list_position(header, 'Low')] AS low_price, numbers[list_position(header, 'Close')] AS close_price,
       if(numbers[list_position(header, 'Volume')] % 1 = 0,
          try_cast(fields[list_position(header, 'Volume')] AS BIGINT), NULL) AS volume,
       numbers[list_position(header, 'Dividends')] AS dividends,
       numbers[list_position(header, 'Stock Splits')] AS stock_splits,
       numbers[list_position(header, 'Capital Gains')] AS capital_gains
FROM accepted
