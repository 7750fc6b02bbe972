-- uses: indicator_table, training_set
WITH staged AS (
    SELECT 'stored' AS stage, ticker FROM daily_bars
    UNION ALL SELECT 'processed', ticker FROM indicator_table
    UNION ALL SELECT 'complete', ticker FROM indicator_table WHERE ${has_all_features}
    UNION ALL SELECT unnest(['labelled', split]), ticker FROM training_set
    UNION ALL SELECT unnest(['stored', 'processed', 'complete', 'labelled', 'train', 'test']), NULL
)
SELECT stage, count(ticker) AS row_count, count(DISTINCT ticker) AS tickers FROM staged GROUP BY stage
