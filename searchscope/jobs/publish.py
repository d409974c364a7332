"""Publish a month's profile to a warehouse table and reconcile row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from searchscope.jobs.profile import read_profiles
from searchscope.sinks.files import append_table, table_row_count

RECONCILE_SCHEMA = StructType([StructField(n, LongType(), False)
                               for n in ("rows_before", "rows_after", "rows_added")])


def _existing_keys(spark: SparkSession, fmt: str, options: dict[str, str],
                   keys: list[str]) -> DataFrame | None:
    """Distinct key values already in the target; None while it is empty."""
    if table_row_count(spark, fmt, options) == 0:
        return None
    return spark.read.format(fmt).options(**options).load().select(*keys).distinct()


def publish_profiles(spark: SparkSession, root: str, month: int, fmt: str,
                     options: dict[str, str], skip_existing: list[str] | None = None
                     ) -> DataFrame:
    """Append every profile row of the month to the target and count before and after.

    Reading the profile fails when the month has no output, before anything
    is appended.  Executors write their partitions to the target in parallel.
    ``skip_existing`` names key columns: rows whose key the target already
    holds are not appended again, which makes republishing a month a no-op.
    """
    profile = read_profiles(spark, root, month)
    if skip_existing:
        present = _existing_keys(spark, fmt, options, skip_existing)
        if present is not None:
            profile = profile.join(present, skip_existing, "left_anti")
    before = table_row_count(spark, fmt, options)
    append_table(profile, fmt, options)
    after = table_row_count(spark, fmt, options)
    return spark.createDataFrame([(before, after, after - before)], RECONCILE_SCHEMA)
