-- uses: indicator_table, newest_model
WITH input AS (
    SELECT *, {'ticker': ticker, 'bar_date': bar_date} AS row_id, (FROM newest_model) AS model_id
    FROM indicator_table WHERE ${has_all_features}
)
SELECT row_id.ticker, row_id.bar_date, count(*)::INTEGER AS trees, avg(node_value) AS predicted_next_day_price,
       min(node_value) AS tree_min, median(node_value) AS tree_median, max(node_value) AS tree_max,
       stddev_pop(node_value) AS tree_stddev
FROM (${tree_paths}) WHERE feature IS NULL GROUP BY 1, 2
