"""Parquet tables laid out as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchscope.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; filters and column pruning reach the scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_source(spark: SparkSession, fmt: str, options: dict[str, str],
                schema=None) -> DataFrame:
    """Full scan of an event or checkpoint table through any connector.

    Deployments pass e.g. ``org.apache.spark.sql.cassandra`` with keyspace and
    table options; locally the same call reads Parquet or CSV files.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()
