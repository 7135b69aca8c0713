"""Column expressions built from Spark functions, for both batch and streaming DataFrames."""
