"""Readers for the raw CSV zone, the dimension maps and published profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchscope import schemas
from searchscope.functions.time import parse_timestamp

# CSV options that keep text byte-exact through a write and read-back: no
# trimming, doubled quotes as the escape, and records that may span lines.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


def _text_schema(schema) -> "schemas.StructType":
    return schemas.StructType([schemas.StructField(f.name, schemas.StringType(), True)
                               for f in schema.fields])


def month_folder(root: str, month: int) -> str:
    """The raw-zone folder of one month: ``<root>/t<month>`` with an unpadded month."""
    return f"{root.rstrip('/')}/t{int(month)}"


def read_search_log_csv(spark: SparkSession, root: str, month: int) -> DataFrame:
    """Every headered CSV under one month folder (daily files or export batches),
    typed without inference.

    Times are read as text and converted with ``try_cast`` so a malformed value
    becomes null instead of failing the job.  Only whole ``t<month>`` path
    segments match, so month 1 never picks up months 10 to 12.
    """
    raw = (spark.read.schema(_text_schema(schemas.SEARCH_LOG))
           .options(**CSV_READ_OPTIONS).option("enforceSchema", "false")
           .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
           .csv(month_folder(root, month)))
    return raw.select(
        "userid",
        parse_timestamp(F.col("createdat")).alias("createdat"),
        parse_timestamp(F.col("cassandra_timestamp")).alias("cassandra_timestamp"),
        "keyword", "searchtype")


def read_maps(spark: SparkSession, category_path: str, user_path: str, region_path: str
              ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The category, user and region maps from headered CSV files or folders of any name."""
    def scan(path, schema):
        return (spark.read.schema(_text_schema(schema)).options(**CSV_READ_OPTIONS)
                .option("enforceSchema", "false").option("recursiveFileLookup", "true").csv(path))

    users = scan(user_path, schemas.USER_MAP).withColumn("age", F.col("age").try_cast("int"))
    return (scan(category_path, schemas.CATEGORY_MAP), users,
            scan(region_path, schemas.REGION_MAP))


def read_dimensions(spark: SparkSession, root: str, month: int,
                    names: tuple[str, str, str] = ("category_map", "user_map", "region_map")
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The month's category, user and region maps from ``<root>/t<month>/``."""
    folder = month_folder(root, month)
    return read_maps(spark, *[f"{folder}/{name}" for name in names])


def file_inventory(spark: SparkSession, prefix: str, suffix: str | None = None) -> DataFrame:
    """Objects under a storage prefix with their sizes, listed by the executors.

    One row per file: its path, folder, size and modification time.  Only
    metadata is selected, so file contents are never read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if suffix:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
    files = reader.load(prefix).select("path", "length", "modificationTime")
    return files.select(
        "path",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified"))
