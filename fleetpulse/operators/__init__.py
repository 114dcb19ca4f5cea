"""Order-level operators: DataFrame-to-DataFrame transforms and aggregations."""
