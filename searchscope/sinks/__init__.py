"""Sinks: CSV and Parquet files, warehouse tables and checkpoint rows."""
