"""Incremental archive of the event table into date-partitioned Parquet.

Each batch has a fixed partition of its own, ``batch=<id>/year=/month=/day=`` under the archive.  A
run that follows a stopped one replaces that batch's partition, so any Parquet reader of the archive
sees every row once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from searchscope.functions.time import wall_clock, with_date_parts
from searchscope.jobs.store import (Batch, CheckpointStore, Written, plan_batch,
                                    write_batch)
from searchscope.operators.cursor import ARCHIVE_JOB, rows_between
from searchscope.schemas import SEARCH_LOG

ARCHIVE_COLUMNS = ["userid", "createdat", "keyword", "searchtype"]
ARCHIVE_SCHEMA = StructType(
    [f for f in SEARCH_LOG.fields if f.name in ARCHIVE_COLUMNS]
    + [StructField(p, IntegerType(), True) for p in ("year", "month", "day")])


def archive_rows(log: DataFrame) -> DataFrame:
    """Event rows without the ingest time, plus the event date's parts."""
    return with_date_parts(log.select(*ARCHIVE_COLUMNS))


def _write_partitioned(df: DataFrame, path: str) -> None:
    (archive_rows(df).hint("rebalance", "year", "month", "day")
     .write.mode("overwrite").partitionBy("year", "month", "day").parquet(path))


def _boundary_rows(spark: SparkSession, log: DataFrame, archive_path: str,
                   batch: Batch) -> DataFrame:
    """Rows stamped exactly at the mark that earlier batches don't hold yet.

    A multiset difference: a repeated row archived once but stored twice
    contributes its second copy.  Only the mark's own date folder is read.
    """
    mark = batch.lower
    at_mark = log.where(F.col("createdat") == wall_clock(mark))
    archived = (_window(_batches(spark, archive_path).where(F.col("batch") != batch.batch_id),
                        mark, mark + dt.timedelta(microseconds=1)).select(*ARCHIVE_COLUMNS))
    missing = at_mark.select(*ARCHIVE_COLUMNS).exceptAll(archived)
    return missing.withColumn("cassandra_timestamp", F.lit(None).cast("timestamp_ntz"))


def write_next_batch(spark: SparkSession, log: DataFrame, store: CheckpointStore,
                     archive_path: str, job: int = ARCHIVE_JOB, inclusive: bool = False,
                     cursor: str = "createdat") -> tuple[Batch | None, Written | None]:
    """Plan and write the next batch without committing it.

    ``inclusive`` resumes at the mark itself (``>=``) but adds only boundary
    rows the archive does not already hold, so rows that arrived late with
    exactly the mark's event time are archived once instead of skipped.
    ``cursor`` names the column the mark follows: event time by default, or
    ``cassandra_timestamp`` so that late-arriving rows are never skipped.
    """
    batch = plan_batch(store, log, job, column=cursor, inclusive=inclusive)
    if batch is None:
        return None, None
    rows = rows_between(log, batch.lower, batch.upper, column=cursor)
    if inclusive and batch.lower is not None and cursor == "createdat":
        boundary = _boundary_rows(spark, log, archive_path, batch)
        rows = rows.unionByName(boundary.select(*rows.columns))
        if rows.isEmpty():
            return batch, Written(0, None)  # nothing to write; the commit closes the batch
    return batch, write_batch(rows, _write_partitioned,
                              f"{archive_path.rstrip('/')}/batch={batch.batch_id}", cursor)


def archive_incremental(spark: SparkSession, log: DataFrame, store: CheckpointStore,
                        archive_path: str, job: int = ARCHIVE_JOB,
                        inclusive: bool = False, cursor: str = "createdat") -> Batch | None:
    """Append rows newer than the job's mark to the archive, then record the new mark.

    An empty batch writes nothing and keeps the mark.  A rerun after a stop
    at any step finishes the pending batch instead of appending it again.
    """
    batch, written = write_next_batch(spark, log, store, archive_path, job, inclusive, cursor)
    if batch is not None:
        store.commit(batch, written)
    return batch


def _batches(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive's rows with the batch that wrote them; none before the first batch."""
    schema = StructType(ARCHIVE_SCHEMA.fields + [StructField("batch", StringType(), True)])
    root = spark._jvm.org.apache.hadoop.fs.Path(archive_path)
    if not root.getFileSystem(spark._jsc.hadoopConfiguration()).exists(root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(archive_path)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive with typed partition columns; date predicates prune folders."""
    return _batches(spark, archive_path).select(*ARCHIVE_SCHEMA.names)


def _window(df: DataFrame, start, end) -> DataFrame:
    lo, hi = wall_clock(start), wall_clock(end)
    days = F.make_date("year", "month", "day")
    return df.where((days >= F.to_date(lo)) & (days <= F.to_date(hi))
                    & (F.col("createdat") >= lo) & (F.col("createdat") < hi))


def archive_window(spark: SparkSession, archive_path: str, start, end) -> DataFrame:
    """Archived rows with event time in ``[start, end)``, pruned to the needed days."""
    return _window(read_archive(spark, archive_path), start, end)
