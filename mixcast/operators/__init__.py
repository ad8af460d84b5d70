"""Panel operators: each takes DataFrames and returns a DataFrame, keyed by unit."""
