WITH splits AS (
    SELECT model_id, tree_id, n.feature,
           n.sample_count * n.impurity
           - nodes[n.left_node + 1].sample_count * nodes[n.left_node + 1].impurity
           - nodes[n.right_node + 1].sample_count * nodes[n.right_node + 1].impurity AS gain,
           sum(gain) OVER (PARTITION BY tree_id) AS total
    FROM (SELECT *, unnest(nodes) AS n FROM forest_trees) WHERE n.feature IS NOT NULL QUALIFY total > 0
)
SELECT model_id, name AS feature,
       coalesce(sum(gain / total) FILTER (splits.feature = name) / count(DISTINCT tree_id), 0) AS importance,
       row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, name)::INTEGER AS importance_rank
FROM (SELECT model_id, unnest(feature_names) AS name FROM model_versions) LEFT JOIN splits USING (model_id)
GROUP BY model_id, name
