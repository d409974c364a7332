"""Streaming sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchscope.schemas import CHANGE_FEED, SEARCH_LOG, TOPIC_MESSAGES


def _file_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """A file stream reads a folder; a single table file is read as its folder
    restricted to that file's name."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return jpath.getParent().toString(), {"pathGlobFilter": jpath.getName()}
    return path, {}


# Per-trigger caps that keep every micro-batch bounded, so a backfill with
# ``availableNow`` runs as a series of batches rather than one huge one.
# Callers override them through ``options``.
MAX_OFFSETS_PER_TRIGGER = "5000000"
MAX_FILES_PER_TRIGGER = "1000"


def read_stream(spark: SparkSession, fmt: str, options: dict[str, str], schema=None,
                path: str | None = None) -> DataFrame:
    """Any streaming source: ``kafka`` or a MongoDB connector when deployed, files locally."""
    options = dict(options)
    if fmt == "kafka":
        options.setdefault("maxOffsetsPerTrigger", MAX_OFFSETS_PER_TRIGGER)
    if path is not None and fmt in ("parquet", "json", "csv", "orc", "text"):
        options.setdefault("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        path, extra = _file_source(spark, path)
        options.update(extra)
    reader = spark.readStream.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """The search topic: ``topic, partition, offset, timestamp, key, value``.

    With ``fmt="kafka"`` pass ``kafka.bootstrap.servers`` and ``subscribe`` in
    ``options`` and no schema; locally the topic is a folder of message files.
    """
    if fmt == "kafka":
        return read_stream(spark, fmt, options or {})
    return read_stream(spark, fmt, options or {}, TOPIC_MESSAGES, path)


def read_change_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """Changes to the search-history collection with their resume position ``seq``."""
    return read_stream(spark, fmt, options or {}, CHANGE_FEED, path)


def read_event_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """New rows of the event table as they are stored."""
    return read_stream(spark, fmt, options or {}, SEARCH_LOG, path)
