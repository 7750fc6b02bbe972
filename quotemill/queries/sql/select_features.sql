-- uses: indicator_table
SELECT ticker, bar_date, 22 AS feature_count,
       [open_price, high_price, low_price, close_price, ${indicator_columns}] AS features
FROM indicator_table WHERE list_count(features) = 22
