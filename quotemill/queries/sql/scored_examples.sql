-- uses: training_set, score_external_model
SELECT *, predicted_next_day_price AS predicted, target - predicted AS error
FROM training_set JOIN score_external_model USING (ticker, bar_date, close_price)
