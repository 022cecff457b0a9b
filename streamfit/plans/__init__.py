"""Jobs: each function takes (spark, root) or DataFrames and returns a DataFrame."""
