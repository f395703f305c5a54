"""Column expressions. They use only Spark's built-in functions, so they work on batch and streaming DataFrames."""
