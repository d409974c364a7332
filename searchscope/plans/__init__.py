"""Runnable queries: each takes ``(spark, root)`` where ``root`` holds the tables
as ``<name>.parquet``, and returns a DataFrame.  SQL constants beside them state
the same result for DuckDB over views of the same tables."""
