"""Reports and models over the rate history. Each takes DataFrames and returns a DataFrame."""
