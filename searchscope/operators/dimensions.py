"""Joins against dimension tables with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we broadcast: a few megabytes of keys and labels even
# with long text.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate for a plan, made without running it; None if there is none."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast only for a table proven small.

    First Catalyst's size estimate for the plan (from file sizes, without
    running anything); when that is unknown or too large, a bounded count
    (``limit(max_rows + 1)``) that stops reading once the bound is passed.
    A larger table is returned unhinted, so Catalyst and adaptive execution
    choose a shuffle join.
    """
    estimate = estimated_bytes(dim)
    if estimate is not None and estimate <= max_bytes:
        return F.broadcast(dim)
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def dedupe_categories(categories: DataFrame) -> DataFrame:
    """Whole-row distinct of the keyword-to-category map."""
    return categories.select("Most_Search", "category").dropDuplicates()


def key_conflicts(dim: DataFrame, key: str, dimension: str) -> DataFrame:
    """Keys with more than one distinct row in a map, with their row counts.

    Nulls compare equal within a row (``dropDuplicates`` semantics); a key
    repeated only as exact copies is not a conflict.
    """
    per_row = (dim.where(F.col(key).isNotNull())
               .groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("copies")))
    return (per_row.groupBy(key)
            .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").alias("total_rows"))
            .where(F.col("distinct_rows") > 1)
            .select(F.lit(dimension).alias("dimension"), F.col(key).cast("string").alias("key"),
                    "distinct_rows", F.col("total_rows").cast("long")))
