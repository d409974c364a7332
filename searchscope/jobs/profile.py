"""The monthly profile as a file-to-file job."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from searchscope.functions.time import wall_clock
from searchscope.schemas import PROFILE
from searchscope.sinks.files import CSV_EXACT_READ_OPTIONS, CSV_WRITE_OPTIONS


# Profiles of many months in one folder, each month in its own partition.
MONTHLY_PROFILES = StructType([StructField("profile_month", StringType(), True), *PROFILE.fields])


def profile_month_folder(root: str, month: int) -> str:
    return f"{root.rstrip('/')}/t{int(month)}"


def write_profiles(profile: DataFrame, root: str, month: int) -> str:
    """Write the month's profile as headered CSV, superseding earlier output.

    Each run writes a new ``version=<time>-<id>`` folder under ``t<month>``;
    readers take the newest version, so a rerun replaces the month's output
    without deleting files an earlier run wrote.
    """
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{profile_month_folder(root, month)}/version={version}"
    profile.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def latest_profile_folder(spark: SparkSession, root: str, month: int) -> str:
    """The newest complete profile version of the month; fails when there is none."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(profile_month_folder(root, month))
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        raise FileNotFoundError(f"no profile output for month {month} under {root}")
    versions = sorted(
        s.getPath().toString() for s in fs.listStatus(folder)
        if s.isDirectory() and s.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    if not versions:
        raise FileNotFoundError(f"no profile output for month {month} under {root}")
    return versions[-1]


def read_profiles(spark: SparkSession, root: str, month: int, schema=PROFILE) -> DataFrame:
    """Every part file of the month's newest profile, with declared column types."""
    path = latest_profile_folder(spark, root, month)
    return (spark.read.schema(schema).options(**CSV_EXACT_READ_OPTIONS)
            .option("pathGlobFilter", "*.csv").csv(path))


def write_dimensions(categories: DataFrame, users: DataFrame, regions: DataFrame,
                     root: str, month: int) -> None:
    """Publish a month's three maps as headered CSV under ``<root>/t<month>/``."""
    folder = profile_month_folder(root, month)
    for name, df in (("category_map", categories), ("user_map", users),
                     ("region_map", regions)):
        df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(f"{folder}/{name}")


def run_profile_job(spark: SparkSession, log_root: str, dims_root: str, out_root: str,
                    month: int, grain: str = "context") -> str:
    """The monthly profile from CSV to CSV.

    Reads every CSV of the month's raw-zone folder with a declared schema,
    the month's three maps, builds the profile as one plan and writes it as
    the month's new output version.  Returns the folder written.
    """
    from searchscope.operators.profile import user_profiles
    from searchscope.sources.files import read_dimensions, read_search_log_csv

    log = read_search_log_csv(spark, log_root, month)
    categories, users, regions = read_dimensions(spark, dims_root, month)
    return write_profiles(user_profiles(log, categories, users, regions, grain=grain),
                          out_root, month)


def months_of(log: DataFrame) -> list[str]:
    """The calendar months with searches, as yyyy-MM."""
    month = F.date_format(F.to_date("createdat"), "yyyy-MM").alias("month")
    return sorted(r["month"] for r in log.select(month).distinct().collect() if r["month"])


def month_log(log: DataFrame, month: str) -> DataFrame:
    """One month's searches, by a time range that reaches the scan."""
    start = dt.datetime.strptime(month, "%Y-%m")
    end = (start + dt.timedelta(days=32)).replace(day=1)
    time = F.col("createdat")
    return log.where((time >= wall_clock(start)) & (time < wall_clock(end)))


def rebuild_profiles(spark: SparkSession, log: DataFrame,
                     map_paths: Callable[[str], tuple[str, str, str]], out_root: str,
                     months: list[str] | None = None) -> list[str]:
    """Profile each month by itself, with the maps it had, and replace that month's output.

    ``map_paths`` gives the files of a month's category, user and region maps.  Output is headered
    CSV in ``profile_month=<yyyy-MM>`` folders; a rebuilt month's folder is exchanged once its new
    files are complete, the other months' files stay.  Without ``months`` all months of the log
    are rebuilt.  Returns the months.
    """
    from searchscope.operators.profile import user_profiles
    from searchscope.sources.files import read_maps

    months = months_of(log) if months is None else months
    for month in months:
        written = Observation(f"profile_{uuid.uuid4().hex}")
        profile = user_profiles(month_log(log, month), *read_maps(spark, *map_paths(month)))
        (profile.observe(written, F.count(F.lit(1)).alias("rows"))
         .withColumn("profile_month", F.lit(month))
         .write.partitionBy("profile_month").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").options(**CSV_WRITE_OPTIONS).csv(out_root))
        if not written.get["rows"]:  # no new files would leave the earlier ones
            (profile.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
             .csv(f"{out_root.rstrip('/')}/profile_month={month}"))
    return months


def read_monthly_profiles(spark: SparkSession, out_root: str) -> DataFrame:
    """The profiles of all months."""
    return (spark.read.schema(MONTHLY_PROFILES).options(**CSV_EXACT_READ_OPTIONS)
            .csv(out_root).select(*MONTHLY_PROFILES.names))
