-- Every node visited by each input row, which has a row_id and a model_id, with the step that led there.
WITH RECURSIVE cells AS (
    UNPIVOT (SELECT row_id, ${feature_columns} FROM input) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE x
), flat AS (
    SELECT model_id, tree_id, unnest(range(len(nodes))) AS node, unnest(nodes, recursive := true) FROM forest_trees
), path AS (
    SELECT row_id, flat.*, NULL::VARCHAR AS via, NULL::DOUBLE AS credit
    FROM input JOIN flat ON flat.model_id = input.model_id AND node = 0
    UNION ALL
    SELECT path.row_id, flat.*, path.feature, flat.node_value - path.node_value
    FROM path
    JOIN cells ON cells.row_id = path.row_id AND cells.feature = path.feature
    JOIN flat ON (flat.tree_id, flat.node) = (path.tree_id, if(x <= path.threshold, path.left_node, path.right_node))
)
SELECT * FROM path
