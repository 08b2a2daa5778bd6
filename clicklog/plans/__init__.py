"""Jobs composed from the operators: each takes (spark, data_dir) and returns a DataFrame."""
