"""The batch cursor: high-water marks, load decisions and batch selection.

A job's mark is the latest ``last_etl_time`` it recorded.  Marks live in a
small audit table, so reading one is a cheap one-row aggregate; the value is
then used as a literal so the source scan can skip row groups (Parquet
min/max statistics) instead of filtering every row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchscope.functions.time import wall_clock

ARCHIVE_JOB = 1001
EXPORT_JOB = 1002


def high_water_mark(log: DataFrame) -> DataFrame:
    """Latest event time, latest ingest time and row count; one row even when empty."""
    return log.agg(F.max("createdat").alias("max_createdat"),
                   F.max("cassandra_timestamp").alias("max_ingest"),
                   F.count(F.lit(1)).alias("rows"))


def latest_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Per job: its latest non-null mark, the count recorded with it and its run count."""
    agg = checkpoints.groupBy("id").agg(
        F.max("last_etl_time").alias("last_etl_time"),
        F.max(F.when(F.col("last_etl_time").isNotNull(),
                     F.struct("last_etl_time", "num_records_processed"))).alias("_best"),
        F.count(F.lit(1)).alias("runs"))
    return agg.select("id", "last_etl_time",
                      F.col("_best.num_records_processed").alias("num_records_processed"),
                      "runs")


def stored_mark(checkpoints: DataFrame, job: int) -> dt.datetime | None:
    """The job's latest non-null mark, read eagerly from the small audit table."""
    row = checkpoints.where(F.col("id") == job).agg(F.max("last_etl_time")).first()
    return row[0] if row else None


def load_decision(log: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per job: first load, nothing to do, incremental or up to date."""
    source_max = log.select(F.max("createdat")).scalar()
    marks = checkpoints.groupBy("id").agg(F.max("last_etl_time").alias("mark"))
    decision = (F.when(F.col("mark").isNull(), "first_load")
                .when(F.col("source_max").isNull(), "nothing_to_do")
                .when(F.col("source_max") > F.col("mark"), "incremental")
                .otherwise("up_to_date"))
    return (marks.withColumn("source_max", source_max)
            .select("id", "mark", "source_max", decision.alias("decision")))


def rows_since(log: DataFrame, mark: dt.datetime | None, inclusive: bool = False,
               column: str = "createdat") -> DataFrame:
    """Rows past the mark (``>``, or ``>=`` when inclusive); every row without a mark."""
    if mark is None:
        return log
    c, m = F.col(column), wall_clock(mark)
    return log.where(c >= m if inclusive else c > m)


def rows_between(log: DataFrame, lower: dt.datetime | None, upper: dt.datetime | None,
                 column: str = "createdat") -> DataFrame:
    """The batch ``(lower, upper]``: after the mark and no later than the fixed bound."""
    c = F.col(column)
    cond = F.lit(True) if upper is None else c <= wall_clock(upper)
    if lower is not None:
        cond = cond & (c > wall_clock(lower))
    return log.where(cond)


def batch_audit(batch: DataFrame, column: str = "createdat") -> DataFrame:
    """``last_etl_time`` and ``num_records_processed`` of a batch; null and 0 when empty."""
    return batch.agg(F.max(column).alias("last_etl_time"),
                     F.count(F.lit(1)).alias("num_records_processed"))


def late_rows(log: DataFrame, checkpoints: DataFrame, job: int = EXPORT_JOB,
              clock_slack: dt.timedelta = dt.timedelta(hours=7)) -> DataFrame:
    """Rows an event-time cursor skipped because they arrived after their window ran.

    With the job's marks sorted ``m_0 < m_1 < ...``, run ``i`` exported the
    window ``(m_(i-1), m_i]``.  Its mark proves that no row with a later event
    time had been ingested when it ran, so the earliest ingest time among rows
    after ``m_i`` bounds the run's time from above (``run_horizon``).  A row of
    window ``i`` ingested after that horizon was not there when its window was
    exported, and every later run starts after ``m_i``: the row is never
    exported.  Rows after the last mark are still pending, not missed.
    Ingest clocks can disagree (a fixed offset on some writers), so a row
    counts only when it arrived more than ``clock_slack`` after the horizon:
    the rows reported were certainly missed.

    The marks come from the small audit table and are applied as a literal
    sorted array, so the log is scanned without a join.
    """
    marks = sorted({r[0] for r in checkpoints
                    .where((F.col("id") == job) & F.col("last_etl_time").isNotNull())
                    .select("last_etl_time").distinct().collect()})
    if not marks:
        return log.select(*log.columns, F.lit(None).cast("timestamp_ntz").alias("covering_mark"),
                          F.lit(None).cast("timestamp_ntz").alias("run_horizon")).limit(0)
    arr = F.array(*[wall_clock(m) for m in marks])
    # The window index is the number of marks before the event time.
    window = reduce(lambda acc, m: acc + (F.col("createdat") > wall_clock(m)).cast("int"),
                    marks, F.lit(0))
    indexed = log.where(F.col("createdat").isNotNull()).withColumn("_window", window)
    firsts = indexed.groupBy("_window").agg(F.min("cassandra_timestamp").alias("_first"))
    after = Window.orderBy("_window").rowsBetween(1, Window.unboundedFollowing)
    horizons = (firsts.withColumn("run_horizon", F.min("_first").over(after))
                .where(F.col("_window") < len(marks))
                .select("_window", "run_horizon",
                        F.element_at(arr, F.col("_window") + 1).alias("covering_mark")))
    return (indexed.join(F.broadcast(horizons), "_window", "inner")
            .where(F.col("cassandra_timestamp")
                   > F.col("run_horizon") + F.make_dt_interval(
                       secs=F.lit(clock_slack.total_seconds())))
            .select(*log.columns, "covering_mark", "run_horizon"))


def late_rows_by_run(log: DataFrame, checkpoints: DataFrame, job: int = EXPORT_JOB,
                     clock_slack: dt.timedelta = dt.timedelta(hours=7)) -> DataFrame:
    """Per export run (its mark): rows and users its event-time window skipped.

    These are the rows an ingest-time cursor would have exported and the
    event-time cursor never does, with the event-time span they cover.
    """
    return (late_rows(log, checkpoints, job, clock_slack)
            .groupBy("covering_mark", "run_horizon")
            .agg(F.count(F.lit(1)).alias("skipped_rows"),
                 F.count_distinct("userid").alias("skipped_users"),
                 F.min("createdat").alias("earliest_event"),
                 F.max("createdat").alias("latest_event")))
