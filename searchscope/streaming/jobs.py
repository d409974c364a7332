"""The streaming jobs: relay, ingest (plain and deduplicated), archive, validation.

Each ``start_*`` function starts streaming queries and returns them; the
caller decides the trigger.  ``run_available_now`` drains everything
available and stops, which is how batch-style backfills and tests run them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from searchscope.functions.text import is_blank
from searchscope.functions.time import with_date_parts, with_ingest_time
from searchscope.operators.history import document_reject_reason
from searchscope.schemas import SEARCH_DOCUMENT
from searchscope.sinks.files import append_table
from searchscope.streaming.codec import decode_messages, encode_event

KEPT_OPERATIONS = ["insert", "update", "delete", "replace"]

RELAYED_MESSAGES = StructType([
    StructField("seq", LongType(), True), StructField("userId", StringType(), True),
    StructField("searchType", StringType(), True), StructField("keyword", StringType(), True),
    StructField("createdAt", StringType(), True), StructField("value", StringType(), True)])
# The event table and reject output written by topic ingest, and the tables
# written from the change feed.
INGESTED_EVENTS = StructType([
    StructField("partition", IntegerType(), True), StructField("offset", LongType(), True),
    StructField("userid", StringType(), True), StructField("createdat", TimestampNTZType(), True),
    StructField("keyword", StringType(), True), StructField("searchtype", StringType(), True),
    StructField("cassandra_timestamp", TimestampNTZType(), True)])
INGEST_REJECTS = StructType([
    StructField("partition", IntegerType(), True), StructField("offset", LongType(), True),
    StructField("reason", StringType(), True), StructField("raw", StringType(), True)])
DIRECT_EVENTS = StructType([
    StructField("seq", LongType(), True), StructField("userid", StringType(), True),
    StructField("createdat", TimestampNTZType(), True), StructField("keyword", StringType(), True),
    StructField("searchtype", StringType(), True),
    StructField("cassandra_timestamp", TimestampNTZType(), True)])
DIRECT_REJECTS = StructType([
    StructField("seq", LongType(), True), StructField("reason", StringType(), True),
    StructField("_id", StringType(), True)])
CLEAN_DOCUMENTS = StructType([StructField("seq", LongType(), True)] + SEARCH_DOCUMENT.fields)
QUARANTINED_DOCUMENTS = StructType(CLEAN_DOCUMENTS.fields
                                   + [StructField("reject_reason", StringType(), True)])
EVENT_COLUMNS = ["userid", "createdat", "keyword", "searchtype"]
# A deduplicated event table also keeps the broker time, which decides between copies.
DEDUPLICATED_EVENTS = StructType(INGESTED_EVENTS.fields
                                 + [StructField("timestamp", TimestampNTZType(), True)])
# Formats written as folders of files; any other name is a table connector.
FILE_FORMATS = ("parquet", "orc", "json")


def start(df: DataFrame, path: str, checkpoint: str, trigger: dict, fmt: str = "parquet",
          partition_by: list[str] | None = None, options: dict[str, str] | None = None,
          name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).options(**(options or {}))
              .trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path) if fmt != "kafka" else writer.start()


def run_available_now(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow``; raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")


AVAILABLE_NOW = {"availableNow": True}


# -- relay: change feed -> topic ------------------------------------------------

def kept_changes(changes: DataFrame) -> DataFrame:
    """Insert, update, delete and replace changes that carry a document."""
    return changes.where(F.col("operationType").isin(*KEPT_OPERATIONS)
                         & F.col("fullDocument").isNotNull())


def relay_messages(changes: DataFrame) -> DataFrame:
    """One unkeyed JSON message per kept change."""
    doc = kept_changes(changes).select("seq", "fullDocument.*")
    return encode_event(doc).select(*RELAYED_MESSAGES.names)


def start_relay(changes: DataFrame, topic_path: str, checkpoint: str,
                trigger: dict = AVAILABLE_NOW, fmt: str = "parquet",
                options: dict[str, str] | None = None,
                messages: Callable[[DataFrame], DataFrame] = relay_messages) -> StreamingQuery:
    """Publish kept changes to the topic, each micro-batch in order of (cluster_time, seq).

    With ``fmt="kafka"`` only ``value`` is sent (no key, so the broker spreads
    messages over partitions); a folder keeps the message fields
    alongside for inspection.  ``messages`` turns changes into the topic's rows.
    """
    def select(msgs: DataFrame) -> DataFrame:
        return msgs if fmt != "kafka" else msgs.select(F.col("value").cast("binary").alias("value"))

    return start_split(changes, lambda batch: messages(batch.orderBy("cluster_time", "seq")),
                       {topic_path: select}, checkpoint, trigger,
                       {topic_path: (fmt, options or {})})


# -- ingest: topic -> event table ---------------------------------------------------

def _stream_id(spark, checkpoint: str) -> str:
    """The id that a streaming query keeps in its checkpoint for its whole life."""
    metadata = spark.read.text(f"{checkpoint}/query/metadata").first()[0]
    return json.loads(metadata)["id"]


@contextmanager
def _repeated_keys_allowed(spark):
    """Let a stream started inside accept JSON objects that repeat a key (the last one counts),
    whatever the caller's session says."""
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def _write_batch(df: DataFrame, target_root: str, batch_id: str, fmt: str) -> None:
    """Write one micro-batch's rows as ``<target_root>/batch=<id>``.

    The id names the stream and its micro-batch, so several streams can fill one table, and a
    repeated micro-batch replaces its own rows.
    """
    df.write.mode("overwrite").format(fmt).save(f"{target_root.rstrip('/')}/batch={batch_id}")


def start_split(stream: DataFrame, prepare, outputs: dict, checkpoint: str,
                trigger: dict = AVAILABLE_NOW, formats: dict | None = None) -> StreamingQuery:
    """One streaming query whose micro-batches feed several outputs.

    ``prepare(batch)`` derives the shared rows once (persisted for the
    writes); ``outputs`` maps an output folder to a function selecting its
    rows.  Each output is written per batch id, so a replayed micro-batch
    adds nothing anywhere and the source is read once.  ``formats`` maps an
    output to another format than Parquet and its options.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"{_stream_id(batch.sparkSession, checkpoint)}-{batch_id}"
        shared = prepare(batch).persist()
        try:
            for path, select in outputs.items():
                fmt, options = (formats or {}).get(path, ("parquet", {}))
                if fmt in FILE_FORMATS:
                    _write_batch(select(shared), path, name, fmt)
                else:
                    append_table(select(shared), fmt, options)
        finally:
            shared.unpersist()

    return (stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{checkpoint}/query").trigger(**trigger).start())


def _rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason",
                                                             "raw")


def start_ingest(messages: DataFrame, events_path: str, rejects_path: str, checkpoint: str,
                 trigger: dict = AVAILABLE_NOW, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Append accepted messages to the event table and the rest to the reject output.

    Each micro-batch is decoded once and feeds both outputs; a bad message
    never stops the job.  Read either table with ``read_ingested``.

    ``fmt`` is the event table's format.  Beside file formats it can name a
    table connector, such as Cassandra's, which takes the table and server
    from ``options``; there a repeated micro-batch writes its rows again, so
    the table needs a key (partition and offset) that lets them replace
    themselves.
    """
    outputs = {
        events_path: lambda d: with_ingest_time(
            d.where(F.col("reason").isNull()).select("partition", "offset", *EVENT_COLUMNS)),
        rejects_path: _rejects,
    }
    with _repeated_keys_allowed(messages.sparkSession):
        return [start_split(messages, decode_messages, outputs, checkpoint, trigger,
                            {events_path: (fmt, options or {})})]


def read_ingested(spark, path: str, schema: StructType = INGESTED_EVENTS,
                  fmt: str = "parquet") -> DataFrame:
    """An ingest output table (events, or rejects with ``INGEST_REJECTS``): every
    micro-batch, without the batch column; empty before the first batch."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", path).format(fmt).load(path)
            .select(*schema.names))


def start_ingest_deduplicated(messages: DataFrame, events_path: str, rejects_path: str,
                              checkpoint: str, trigger: dict = AVAILABLE_NOW
                              ) -> list[StreamingQuery]:
    """Ingest for a table that shows each payload (user, type, keyword, time) only once.

    Each micro-batch adds the earliest copy it holds of every payload, with its broker time.
    ``read_deduplicated`` keeps the earliest of these, so the table doesn't depend on how the
    topic was cut into micro-batches, and the stream needs no state that grows with the topic.
    """
    def earliest(decoded: DataFrame) -> DataFrame:
        first = (decoded.where(F.col("reason").isNull()).groupBy(*EVENT_COLUMNS)
                 .agg(_earliest("partition", "offset")))
        return with_ingest_time(first.select(*EVENT_COLUMNS, "first.*")).select(
            *DEDUPLICATED_EVENTS.names)

    outputs = {events_path: earliest, rejects_path: _rejects}
    with _repeated_keys_allowed(messages.sparkSession):
        return [start_split(messages, decode_messages, outputs, checkpoint, trigger)]


def _earliest(*columns: str) -> Column:
    """The copy with the least broker time (a missing one counts as last), then partition and
    offset."""
    return F.min(F.struct(F.col("timestamp").isNull().alias("_untimed"), "timestamp", *columns)
                 ).alias("first")


def read_deduplicated(spark, path: str) -> DataFrame:
    """The event table of a deduplicated ingest: the earliest copy of each payload."""
    return (read_ingested(spark, path, DEDUPLICATED_EVENTS).groupBy(*EVENT_COLUMNS)
            .agg(_earliest("partition", "offset", "cassandra_timestamp"))
            .select(*EVENT_COLUMNS, "first.*").select(*INGESTED_EVENTS.names))


# -- continuous archive ---------------------------------------------------------------

def start_archive(events: DataFrame, archive_path: str, checkpoint: str,
                  trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Archive rows as they arrive into year/month/day folders of their event date."""
    rows = with_date_parts(events.select(*EVENT_COLUMNS))
    return start(rows, archive_path, checkpoint, trigger, partition_by=["year", "month", "day"])


# -- document validation on the change feed --------------------------------------------

def validated_documents(changes: DataFrame) -> DataFrame:
    docs = changes.where(F.col("fullDocument").isNotNull()).select("seq", "fullDocument.*")
    return docs.withColumn("reject_reason", document_reject_reason())


def start_validate(changes: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
                   trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Append valid documents to the clean table and invalid ones, with reason, to quarantine."""
    doc_cols = ["seq"] + [f.name for f in SEARCH_DOCUMENT.fields]
    outputs = {
        clean_path: lambda d: d.where(F.col("reject_reason").isNull()).select(*doc_cols),
        quarantine_path: lambda d: d.where(F.col("reject_reason").isNotNull())
        .select(*doc_cols, "reject_reason"),
    }
    return [start_split(changes, validated_documents, outputs, checkpoint, trigger)]


# -- change feed straight into the event table ----------------------------------------

def direct_events(changes: DataFrame) -> DataFrame:
    doc = kept_changes(changes).select("seq", "fullDocument.*")
    usable = ~is_blank(F.col("userId")) & F.col("createdAt").isNotNull()
    return doc.withColumn("_usable", usable)


def start_direct_ingest(changes: DataFrame, events_path: str, rejects_path: str,
                        checkpoint: str, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Kept changes become event rows; those without user or time go to the reject output."""
    outputs = {
        events_path: lambda d: with_ingest_time(d.where(F.col("_usable")).select(
            "seq", F.col("userId").alias("userid"), F.col("createdAt").alias("createdat"),
            "keyword", F.col("searchType").alias("searchtype"))),
        rejects_path: lambda d: d.where(~F.col("_usable")).select(
            "seq", F.when(is_blank(F.col("userId")), "missing_user").otherwise("missing_time")
            .alias("reason"), "_id"),
    }
    return [start_split(changes, direct_events, outputs, checkpoint, trigger)]
