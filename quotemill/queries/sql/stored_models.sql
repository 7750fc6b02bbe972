SELECT * FROM model_versions WHERE model_id IN (SELECT model_id FROM forest_trees)
