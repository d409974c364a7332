"""Batch and streaming sources, all with declared schemas."""

from searchscope.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
