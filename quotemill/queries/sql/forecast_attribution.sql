-- uses: indicator_table, newest_model
WITH input AS (
    SELECT *, ticker AS row_id, (FROM newest_model) AS model_id FROM indicator_table WHERE ${has_all_features}
    QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)
), named AS (
    SELECT row_id, bar_date, unnest(feature_names) AS name FROM input JOIN model_versions USING (model_id)
)
SELECT row_id AS ticker, name AS feature, bar_date, avg(node_value) FILTER (node = 0) AS base_value,
       sum(if(via = name, credit, 0)) / count(DISTINCT tree_id) AS contribution
FROM named JOIN (${tree_paths}) USING (row_id) GROUP BY 1, 2, 3
