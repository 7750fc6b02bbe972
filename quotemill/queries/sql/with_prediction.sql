SELECT input.*, predicted_next_day_price
FROM input JOIN (
    SELECT row_id, avg(node_value ORDER BY tree_id) AS predicted_next_day_price
    FROM (${tree_paths}) WHERE feature IS NULL GROUP BY row_id
) USING (row_id)
