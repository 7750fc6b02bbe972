-- uses: snapshot_indicators, newest_model
WITH input AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY place DESC)::INTEGER AS recency,
           (series, place) AS row_id, (FROM newest_model) AS model_id
    FROM snapshot_indicators WHERE ${has_all_features} QUALIFY recency <= 5
)
SELECT ticker, snapshot_at, recency, bar_date, close_price, predicted_next_day_price FROM (${with_prediction})
