-- uses: scored_examples
SELECT ticker, bar_date, target AS actual, predicted, abs(error) AS abs_error
FROM scored_examples QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)
