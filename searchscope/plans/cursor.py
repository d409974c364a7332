"""Cursor queries: marks, load decisions, batch selection and storage order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchscope.operators import cursor, ordering
from searchscope.sources import read_table


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest event time and ingest time of the search table."""
    return cursor.high_water_mark(read_table(spark, root, "search_log"))


HIGH_WATER_MARK_SQL = """
SELECT max(createdat) AS max_createdat, max(cassandra_timestamp) AS max_ingest, COUNT(*) AS rows
FROM search_log
"""


def latest_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Each export job's current mark and the count recorded with it."""
    return cursor.latest_checkpoints(read_table(spark, root, "etl_checkpoints"))


LATEST_CHECKPOINTS_SQL = """
WITH m AS (SELECT id, max(last_etl_time) AS last_etl_time, COUNT(*) AS runs
           FROM etl_checkpoints GROUP BY id)
SELECT m.id, m.last_etl_time,
       (SELECT max(c.num_records_processed) FROM etl_checkpoints c
        WHERE c.id = m.id AND c.last_etl_time = m.last_etl_time) AS num_records_processed,
       m.runs
FROM m
"""


def load_decision(spark: SparkSession, root: str) -> DataFrame:
    """Per export job: first load, nothing to do, incremental or up to date."""
    return cursor.load_decision(read_table(spark, root, "search_log"),
                                read_table(spark, root, "etl_checkpoints"))


LOAD_DECISION_SQL = """
WITH m AS (SELECT id, max(last_etl_time) AS mark FROM etl_checkpoints GROUP BY id),
s AS (SELECT max(createdat) AS source_max FROM search_log)
SELECT m.id, m.mark, s.source_max,
  CASE WHEN m.mark IS NULL THEN 'first_load' WHEN s.source_max IS NULL THEN 'nothing_to_do'
       WHEN s.source_max > m.mark THEN 'incremental' ELSE 'up_to_date' END AS decision
FROM m, s
"""

_EXPORT_MARK_SQL = "(SELECT max(last_etl_time) FROM etl_checkpoints WHERE id = 1002)"


def _export_batch(spark: SparkSession, root: str, inclusive: bool) -> DataFrame:
    log = read_table(spark, root, "search_log")
    mark = cursor.stored_mark(read_table(spark, root, "etl_checkpoints"), cursor.EXPORT_JOB)
    return cursor.rows_since(log, mark, inclusive=inclusive)


def rows_since_strict(spark: SparkSession, root: str) -> DataFrame:
    """Search rows strictly after the daily export job's mark."""
    return _export_batch(spark, root, inclusive=False)


ROWS_SINCE_STRICT_SQL = f"""
SELECT * FROM search_log
WHERE {_EXPORT_MARK_SQL} IS NULL OR createdat > {_EXPORT_MARK_SQL}
"""


def rows_since_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """Search rows at or after the daily export job's mark."""
    return _export_batch(spark, root, inclusive=True)


ROWS_SINCE_INCLUSIVE_SQL = f"""
SELECT * FROM search_log
WHERE {_EXPORT_MARK_SQL} IS NULL OR createdat >= {_EXPORT_MARK_SQL}
"""


def batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """The latest event time and row count of the next export batch."""
    return cursor.batch_audit(_export_batch(spark, root, inclusive=False))


BATCH_AUDIT_SQL = f"""
SELECT max(createdat) AS last_etl_time, COUNT(*) AS num_records_processed
FROM ({ROWS_SINCE_STRICT_SQL})
"""


def newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Each user's searches numbered newest first, as the event table stores them."""
    log = read_table(spark, root, "search_log")
    return ordering.number_newest_first(
        log, "userid", "createdat", [F.col("cassandra_timestamp").desc_nulls_last()])


NEWEST_FIRST_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY userid
               ORDER BY createdat DESC NULLS LAST, cassandra_timestamp DESC NULLS LAST) AS INTEGER)
       AS position
FROM search_log
"""


def late_rows_missed_by_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Rows the daily export's event-time cursor skipped because they arrived late."""
    return cursor.late_rows(read_table(spark, root, "search_log"),
                            read_table(spark, root, "etl_checkpoints"), cursor.EXPORT_JOB)


def cursor_gap_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per daily-export run, the late rows its event-time window skipped."""
    return cursor.late_rows_by_run(read_table(spark, root, "search_log"),
                                   read_table(spark, root, "etl_checkpoints"), cursor.EXPORT_JOB)
