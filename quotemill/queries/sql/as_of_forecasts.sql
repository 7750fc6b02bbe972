-- uses: snapshot_indicators, stored_models
WITH snapshots AS (
    SELECT *, (SELECT model_id FROM stored_models WHERE uploaded_at <= snapshot_at
               ORDER BY uploaded_at DESC, model_id DESC LIMIT 1) AS model_id
    FROM (SELECT DISTINCT ticker, snapshot_at FROM snapshot_bars)
), input AS (
    SELECT *, series AS row_id FROM snapshot_indicators JOIN snapshots USING (ticker, snapshot_at)
    WHERE ${has_all_features} QUALIFY place = max(place) OVER (PARTITION BY series)
)
SELECT snapshots.*, input.bar_date AS last_date, input.close_price AS last_close, predicted_next_day_price AS forecast
FROM snapshots LEFT JOIN input USING (ticker, snapshot_at) LEFT JOIN (${with_prediction}) USING (row_id)
