-- uses: training_set
UNPIVOT training_set ON ${feature_columns}, target INTO NAME feature VALUE x
