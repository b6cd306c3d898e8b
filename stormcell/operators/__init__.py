"""Domain transformations. Each takes DataFrames and returns a DataFrame, without writing persistent output."""
