"""DataFrame operators, each a function of DataFrames and column names."""
