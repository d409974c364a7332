"""Batch job queries: archive, exports, publish and the storage inventory.

Each query runs the job against fresh folders under the session's
checkpoint directory and returns what the job wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchscope.jobs import archive as archive_job
from searchscope.jobs import export as export_job
from searchscope.jobs.chain import feed_to_profiles as chain_job
from searchscope.jobs.profile import (months_of, read_monthly_profiles, read_profiles,
                                      rebuild_profiles, write_profiles)
from searchscope.jobs.publish import publish_profiles as publish_job
from searchscope.jobs.store import CheckpointStore
from searchscope.operators import profile
from searchscope.operators.cursor import ARCHIVE_JOB, EXPORT_JOB
from searchscope.plans._sql import profile_sql
from searchscope.schemas import PROFILE
from searchscope.session import work_dir
from searchscope.sinks.files import write_csv
from searchscope.sources import read_table, table_path
from searchscope.sources.files import file_inventory as list_files
from searchscope.streaming.sources import read_change_feed

# Run date of the daily and full exports.
RUN_DATE = dt.date(2024, 11, 4)
# Month folder the profile is written to before publishing.
PROFILE_MONTH = 11


def _store(spark: SparkSession, root: str, base: str) -> CheckpointStore:
    return CheckpointStore(spark, f"{base}/checkpoints",
                           history=read_table(spark, root, "etl_checkpoints"))


def archive_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Append rows after the archive job's mark to a date-partitioned archive."""
    base = work_dir(spark, "archive-incremental")
    store = _store(spark, root, base)
    archive_job.archive_incremental(spark, read_table(spark, root, "search_log"), store,
                                    f"{base}/archive", ARCHIVE_JOB)
    return archive_job.read_archive(spark, f"{base}/archive")


_ARCHIVE_MARK_SQL = "(SELECT max(last_etl_time) FROM etl_checkpoints WHERE id = 1001)"

ARCHIVE_INCREMENTAL_SQL = f"""
SELECT userid, createdat, keyword, searchtype,
       CAST(year(CAST(createdat AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(createdat AS DATE)) AS INTEGER) AS month,
       CAST(day(CAST(createdat AS DATE)) AS INTEGER) AS day
FROM search_log
WHERE createdat <= (SELECT max(createdat) FROM search_log)
  AND ({_ARCHIVE_MARK_SQL} IS NULL OR createdat > {_ARCHIVE_MARK_SQL})
"""


def archive_rerun_after_crash(spark: SparkSession, root: str) -> DataFrame:
    """A run that wrote its batch but stopped before committing, then a clean rerun.

    The archive holds the batch once and exactly one new checkpoint row exists.
    """
    base = work_dir(spark, "archive-rerun")
    log = read_table(spark, root, "search_log")
    store = _store(spark, root, base)
    archive_job.write_next_batch(spark, log, store, f"{base}/archive", ARCHIVE_JOB)
    archive_job.archive_incremental(spark, log, store, f"{base}/archive", ARCHIVE_JOB)
    commits = store.commits(ARCHIVE_JOB).count()
    if commits > 1:
        raise RuntimeError(f"rerun recorded {commits} checkpoints for one batch")
    return archive_job.read_archive(spark, f"{base}/archive")


ARCHIVE_RERUN_AFTER_CRASH_SQL = ARCHIVE_INCREMENTAL_SQL
ARCHIVE_TIME_WINDOW_SQL = f"""
SELECT * FROM ({ARCHIVE_INCREMENTAL_SQL})
WHERE createdat >= TIMESTAMP '2024-10-25 00:00:00' AND createdat < TIMESTAMP '2024-11-01 00:00:00'
"""


# Event-time window read back from the archive.
WINDOW_START = dt.datetime(2024, 10, 25)
WINDOW_END = dt.datetime(2024, 11, 1)


def archive_time_window(spark: SparkSession, root: str) -> DataFrame:
    """Archive the rows after the archive job's mark, then read one week back.

    The read filters on the ``year/month/day`` folders before the event time,
    so only that week's folders are listed and scanned.
    """
    base = work_dir(spark, "archive-window")
    store = _store(spark, root, base)
    archive_job.archive_incremental(spark, read_table(spark, root, "search_log"), store,
                                    f"{base}/archive", ARCHIVE_JOB)
    return archive_job.archive_window(spark, f"{base}/archive", WINDOW_START, WINDOW_END)


def export_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Daily CSV export of rows after the export job's mark, read back as written."""
    base = work_dir(spark, "export-incremental")
    store = _store(spark, root, base)
    _, folder = export_job.export_incremental(spark, read_table(spark, root, "search_log"),
                                              store, f"{base}/exports", RUN_DATE, EXPORT_JOB)
    if folder is None:
        return spark.createDataFrame([], export_job.EXPORT_ROW)
    return export_job.read_export(spark, folder)


_EXPORT_MARK_SQL = "(SELECT max(last_etl_time) FROM etl_checkpoints WHERE id = 1002)"
_EXPORT_SHAPE_SQL = """
SELECT userid, strftime(createdat, '%Y-%m-%d %H:%M:%S.%f') AS createdat,
       strftime(cassandra_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS cassandra_timestamp,
       keyword, searchtype
FROM search_log
"""

EXPORT_INCREMENTAL_SQL = f"""
{_EXPORT_SHAPE_SQL}
WHERE createdat <= (SELECT max(createdat) FROM search_log)
  AND ({_EXPORT_MARK_SQL} IS NULL OR createdat > {_EXPORT_MARK_SQL})
"""


def export_full(spark: SparkSession, root: str) -> DataFrame:
    """Full CSV snapshot under its own prefix, read back; its row count is reported."""
    base = work_dir(spark, "export-full")
    _, folder = export_job.export_full(spark, read_table(spark, root, "search_log"),
                                       f"{base}/exports", RUN_DATE)
    if folder is None:
        return spark.createDataFrame([], export_job.EXPORT_ROW)
    return export_job.read_export(spark, folder)


EXPORT_FULL_SQL = _EXPORT_SHAPE_SQL


def publish_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Write the month's profile, append it to a warehouse table and reconcile counts."""
    base = work_dir(spark, "publish-profiles")
    prof = profile.user_profiles(read_table(spark, root, "search_log"),
                                 read_table(spark, root, "category_map"),
                                 read_table(spark, root, "user_map"),
                                 read_table(spark, root, "region_map"))
    write_profiles(prof, f"{base}/profiles", PROFILE_MONTH)
    return publish_job(spark, f"{base}/profiles", PROFILE_MONTH, "parquet",
                       {"path": f"{base}/warehouse/user_profile"})


PUBLISH_PROFILES_SQL = f"""
SELECT CAST(0 AS BIGINT) AS rows_before, COUNT(*) AS rows_after, COUNT(*) AS rows_added
FROM ({profile_sql()})
"""


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Objects under the tables folder with their sizes, and a count per folder."""
    files = list_files(spark, root)
    per_folder = files.groupBy("folder").agg(F.count(F.lit(1)).alias("objects_in_folder"),
                                             F.sum("bytes").alias("folder_bytes"))
    return files.join(per_folder, "folder").select(
        "path", "folder", "bytes", "modified", "objects_in_folder", "folder_bytes")


def profile_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every month's profile, from that month's searches and maps.

    The maps are first laid out as the files that the job reads, one of each kind per month."""
    base = work_dir(spark, "backfill")
    log = read_table(spark, root, "search_log")
    names = ("category_map", "user_map", "region_map")
    maps = {name: read_table(spark, root, f"{name}_monthly") for name in names}
    months = months_of(log)
    for month in months:
        for name, rows in maps.items():
            write_csv(rows.where(F.col("map_month") == month).drop("map_month"),
                      f"{base}/maps/{name}_{month}")
    rebuild_profiles(spark, log, lambda month: tuple(f"{base}/maps/{name}_{month}"
                                                     for name in names), f"{base}/profiles", months)
    return read_monthly_profiles(spark, f"{base}/profiles")


PROFILE_BACKFILL_SQL = """
WITH l AS (SELECT *, strftime(createdat, '%Y-%m') AS pm, CAST(createdat AS DATE) AS d,
                  COALESCE(dayofweek(createdat) IN (0, 6), false) AS is_weekend,
                  CASE WHEN hour(createdat) < 6 THEN 'Night' WHEN hour(createdat) < 12 THEN 'Morning'
                       WHEN hour(createdat) < 18 THEN 'Afternoon' ELSE 'Evening' END AS time_period
           FROM search_log),
days AS (SELECT pm, userid, COUNT(DISTINCT d) AS n FROM l GROUP BY 1, 2),
cells AS (SELECT pm, userid, keyword, is_weekend, time_period, COUNT(*) AS total
          FROM l GROUP BY 1, 2, 3, 4, 5),
top AS (SELECT * FROM (SELECT *, row_number() OVER (
            PARTITION BY pm, userid ORDER BY total DESC, keyword ASC NULLS LAST, is_weekend,
                                             time_period) AS rn FROM cells) WHERE rn = 1)
SELECT t.pm AS profile_month, u.location, t.userid, t.keyword AS Most_Search,
       d.n AS Number_Active_Date, printf('%.2f', d.n / 30 * 100) AS Activeness,
       CAST(substr(t.pm, 6) AS INTEGER) AS month, t.is_weekend, t.time_period,
       t.total AS TotalSearch, CAST(t.rn AS INTEGER) AS Rank, c.category, u.user_name, u.age,
       u.gender, u.subscription_type,
       TRY_CAST(trim(u.registration_date) AS DATE) AS registration_date, r.Region, r.Time_Zone
FROM top t JOIN days d ON d.pm = t.pm AND d.userid = t.userid
LEFT JOIN (SELECT DISTINCT map_month, Most_Search, category FROM category_map_monthly) c
  ON c.map_month = t.pm AND c.Most_Search = t.keyword
JOIN user_map_monthly u ON u.map_month = t.pm AND u.userid = t.userid
JOIN region_map_monthly r ON r.map_month = t.pm AND r.location = u.location
"""


def feed_to_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profiles after one run from the change feed to the warehouse table."""
    base = work_dir(spark, "feed-to-profiles")
    maps = tuple(read_table(spark, root, name) for name in ("category_map", "user_map",
                                                            "region_map"))
    exported = chain_job(spark, read_change_feed(spark, table_path(root, "change_feed")), maps,
                         base, RUN_DATE, {"path": f"{base}/warehouse/user_profile"})
    if not exported:
        return spark.createDataFrame([], PROFILE)
    return read_profiles(spark, f"{base}/profiles", RUN_DATE.month)


FEED_TO_PROFILES_SQL = f"""
WITH search_log AS (
  SELECT fullDocument.userId AS userid, fullDocument.createdAt AS createdat,
         fullDocument.keyword AS keyword FROM change_feed
  WHERE operationType IN ('insert', 'update', 'delete', 'replace') AND fullDocument IS NOT NULL
    AND length(fullDocument.userId) > 0 AND fullDocument.createdAt IS NOT NULL)
SELECT * FROM ({profile_sql()})
"""
