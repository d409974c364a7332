"""CSV exports of the event table: daily increments and full snapshots."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchscope.functions.time import format_timestamp
from searchscope.jobs.store import (Batch, CheckpointStore, _token, is_complete, plan_batch,
                                    write_batch)
from searchscope.operators.cursor import EXPORT_JOB, rows_between
from searchscope.schemas import EXPORT_ROW
from searchscope.sinks.files import read_csv_exact, write_csv

FULL_PREFIX = "full"
logger = logging.getLogger(__name__)


def export_rows(log: DataFrame) -> DataFrame:
    """Export shape: text as stored, times with six fraction digits."""
    return log.select("userid", format_timestamp(F.col("createdat")).alias("createdat"),
                      format_timestamp(F.col("cassandra_timestamp")).alias("cassandra_timestamp"),
                      "keyword", "searchtype")


def month_folder(root: str, run_date: dt.date) -> str:
    return f"{root.rstrip('/')}/t{run_date.month}"


def daily_export_path(root: str, run_date: dt.date, lower: dt.datetime | None) -> str:
    """``<root>/t<month>/<yyyyMMdd>_<lower bound>``: one folder per batch, never reused."""
    return f"{month_folder(root, run_date)}/{run_date:%Y%m%d}_{_token(lower)}"


def full_export_path(root: str, run_date: dt.date) -> str:
    """Snapshots live under their own prefix so daily readers never see them."""
    return f"{root.rstrip('/')}/{FULL_PREFIX}/t{run_date.month}/{run_date:%Y%m%d}_full_load"


def export_incremental(spark: SparkSession, log: DataFrame, store: CheckpointStore,
                       root: str, run_date: dt.date, job: int = EXPORT_JOB,
                       recover: bool = False, cursor: str = "createdat"
                       ) -> tuple[Batch | None, str | None]:
    """Export rows after the job's mark as headered CSV for the run date, then commit.

    With ``recover`` and no stored mark, the cursor is recovered from the
    exports themselves (the last-named export of this month, else last
    month).  ``cursor`` names the column the mark follows; the ingest time
    (``cassandra_timestamp``) never skips rows that arrive late.  Returns the
    batch and its folder, or ``(None, None)`` for an empty batch, which
    writes nothing and records nothing.
    """
    fallback = None
    if recover and store.mark(job) is None:
        fallback = recover_mark(spark, root, run_date).first()["recovered_mark"]
    # A batch keeps the folder of its first try's day.
    batch = plan_batch(store, log, job, column=cursor, fallback_mark=fallback,
                       target=lambda lower: daily_export_path(root, run_date, lower))
    if batch is None:
        return None, None
    rows = rows_between(log, batch.lower, batch.upper, column=cursor)
    store.commit(batch, write_batch(rows, _write_export, batch.target, cursor))
    return batch, batch.target


def _write_export(df: DataFrame, path: str) -> None:
    """Write an export's folder; what a stopped try left there is replaced."""
    write_csv(export_rows(df), path, mode="overwrite")


def export_full(spark: SparkSession, log: DataFrame, root: str, run_date: dt.date
                ) -> tuple[int, str | None]:
    """Snapshot the whole table as headered CSV; returns the row count and folder.

    The count is observed during the write, so the table is read once, and
    logged.  An empty table writes nothing.  A complete snapshot of the same
    day is never replaced.
    """
    target = full_export_path(root, run_date)
    if log.isEmpty():
        return 0, None
    if is_complete(spark, target):
        raise FileExistsError(f"snapshot {target} already exists")
    rows = write_batch(log, _write_export, target).rows
    logger.info("exported %d rows to %s", rows, target)
    return rows, target


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back exactly: text is never trimmed or re-typed."""
    return read_csv_exact(spark, path, EXPORT_ROW)


def _export_folders(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)
             if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
             and is_complete(spark, s.getPath().toString())]
    # A day's first load comes before the exports that continue from it.
    return sorted(names, key=lambda name: name.replace("_initial", "_"))


def recover_mark(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    """Recover the export cursor from the exports themselves when no mark is stored.

    Looks in the run month's folder, else the previous month's (January
    falls back to December), takes the last-named export there and returns
    one row: ``month_folder, export_name, recovered_mark`` where the mark is
    the latest event time in that export; both names and the mark are null
    when neither month has an export.  Only whole ``t<month>`` folder names
    match, so month 1 never picks up months 10 to 12.
    """
    previous = (run_date.replace(day=1) - dt.timedelta(days=1))
    for day in (run_date, previous):
        folder = month_folder(root, day)
        names = _export_folders(spark, folder)
        if names:
            name = names[-1]
            rows = read_export(spark, f"{folder}/{name}")
            return rows.agg(F.max(F.col("createdat").try_cast("timestamp_ntz"))
                            .alias("recovered_mark")).select(
                F.lit(f"t{day.month}").alias("month_folder"), F.lit(name).alias("export_name"),
                "recovered_mark")
    return spark.createDataFrame(
        [(None, None, None)], "month_folder string, export_name string, recovered_mark timestamp_ntz")
