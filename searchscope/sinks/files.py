"""File and table writers that keep values exact through a read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Headered CSV that preserves leading/trailing spaces, quotes and line breaks;
# an empty string is written quoted and a null as an empty field.  One task reads a
# whole file, as records may span lines, so large outputs are cut into several files.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "maxRecordsPerFile": "500000",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading counterpart: records may span lines, and only an unquoted empty
# field is null (the null marker is a character that never occurs in text).
CSV_EXACT_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_EXACT_READ_OPTIONS).csv(path)


def append_table(df: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Append rows to a warehouse table through any writer.

    For a SQL warehouse pass ``fmt="jdbc"`` with ``url``, ``dbtable`` and
    credentials from the caller; executors write their partitions in parallel.
    """
    df.write.format(fmt).options(**options).mode("append").save()


def table_row_count(spark: SparkSession, fmt: str, options: dict[str, str]) -> int:
    """Rows in a warehouse table; a JDBC table answers with a pushed ``COUNT(*)``.

    A table that does not exist yet counts as empty.
    """
    if fmt == "jdbc":
        opts = {k: v for k, v in options.items() if k != "dbtable"}
        opts["query"] = f"SELECT COUNT(*) AS n FROM {options['dbtable']}"
        return int(spark.read.format("jdbc").options(**opts).load().first()[0])
    path = options["path"]
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return 0
    return spark.read.format(fmt).options(**options).load().select(F.count(F.lit(1))).first()[0]
