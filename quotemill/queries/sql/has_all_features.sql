list_count([${feature_columns}]) = 23
