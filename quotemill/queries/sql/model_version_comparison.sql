-- uses: training_set, stored_models
WITH input AS (
    SELECT *, (ticker, bar_date, model_id) AS row_id
    FROM (SELECT *, unnest((SELECT list(model_id) FROM stored_models)) AS model_id FROM training_set)
    WHERE split = 'test'
)
SELECT model_id, date_trunc('month', bar_date)::DATE AS month_start, count(*) AS examples,
       avg(target - predicted_next_day_price) AS mean_error, avg(abs(target - predicted_next_day_price)) AS mae,
       sqrt(avg((target - predicted_next_day_price) ** 2)) AS rmse, avg(abs(target - close_price)) AS naive_mae
FROM (${with_prediction}) GROUP BY 1, 2
