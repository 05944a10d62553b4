"""Table-level Spark jobs: plain functions from DataFrames to a DataFrame."""
