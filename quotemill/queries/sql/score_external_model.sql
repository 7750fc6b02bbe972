-- uses: indicator_table, newest_model
WITH input AS (
    SELECT *, (ticker, bar_date) AS row_id, (FROM newest_model) AS model_id
    FROM indicator_table WHERE ${has_all_features}
)
SELECT ticker, bar_date, model_id, close_price, predicted_next_day_price FROM (${with_prediction})
