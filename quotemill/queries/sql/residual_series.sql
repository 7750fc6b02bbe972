-- uses: scored_examples
SELECT ticker, bar_date, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS test_index,
       target AS actual, predicted, error AS residual
FROM scored_examples WHERE split = 'test'
