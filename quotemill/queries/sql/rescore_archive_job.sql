-- uses: snapshot_indicators, newest_model
WITH every_bar AS (
    SELECT *, (series, place) AS row_id, (FROM newest_model) AS model_id FROM snapshot_indicators
), input AS (
    SELECT * FROM every_bar WHERE ${has_all_features}
)
SELECT ticker, snapshot_at, model_id, count(*) AS bars, count(p) AS scored_rows,
       min(p) AS min_prediction, avg(p) AS mean_prediction, max(p) AS max_prediction
FROM every_bar LEFT JOIN (SELECT row_id, predicted_next_day_price AS p FROM (${with_prediction})) USING (row_id)
GROUP BY 1, 2, 3
