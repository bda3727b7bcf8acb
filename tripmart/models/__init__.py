"""The warehouse models, each a pure function from DataFrames to a DataFrame."""
