"""Streaming queries, each drained with ``availableNow`` and read back from its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from searchscope.jobs.archive import ARCHIVE_SCHEMA
from searchscope.session import work_dir
from searchscope.sources import table_path
from searchscope.streaming import jobs, mirror
from searchscope.streaming.sources import read_change_feed, read_event_stream, read_topic


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, table_path(root, "topic_messages"))


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_change_feed(spark, table_path(root, "change_feed"))


def _ingested(spark: SparkSession, root: str, dedupe: bool) -> tuple[str, str]:
    base = work_dir(spark, "ingest-dedup" if dedupe else "ingest")
    start = jobs.start_ingest_deduplicated if dedupe else jobs.start_ingest
    jobs.run_available_now(start(_topic(spark, root), f"{base}/events", f"{base}/rejects",
                                 f"{base}/checkpoints"))
    return f"{base}/events", f"{base}/rejects"


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """The event table after the whole topic is consumed."""
    events, _ = _ingested(spark, root, dedupe=False)
    return jobs.read_ingested(spark, events)


def ingest_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The reject output of the topic ingest with each message's first failing check."""
    _, rejects = _ingested(spark, root, dedupe=False)
    return jobs.read_ingested(spark, rejects, jobs.INGEST_REJECTS)


def ingest_events_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The event table when each redelivered payload is stored once."""
    events, _ = _ingested(spark, root, dedupe=True)
    return jobs.read_deduplicated(spark, events)


def stream_archive_events(spark: SparkSession, root: str) -> DataFrame:
    """The date-partitioned archive after streaming the whole event table."""
    base = work_dir(spark, "stream-archive")
    q = jobs.start_archive(read_event_stream(spark, table_path(root, "search_log")),
                           f"{base}/archive", f"{base}/checkpoint")
    jobs.run_available_now([q])
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{base}/archive").select(
        *ARCHIVE_SCHEMA.names)


STREAM_ARCHIVE_EVENTS_SQL = """
SELECT userid, createdat, keyword, searchtype,
       CAST(year(CAST(createdat AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(createdat AS DATE)) AS INTEGER) AS month,
       CAST(day(CAST(createdat AS DATE)) AS INTEGER) AS day
FROM search_log
"""


def stream_validate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents from the change feed with their validation result."""
    base = work_dir(spark, "stream-validate")
    jobs.run_available_now(jobs.start_validate(_changes(spark, root), f"{base}/clean",
                                               f"{base}/quarantine", f"{base}/checkpoints"))
    clean = jobs.read_ingested(spark, f"{base}/clean", jobs.CLEAN_DOCUMENTS).select(
        "seq", "_id", F.lit(None).cast(StringType()).alias("reject_reason"))
    quarantine = jobs.read_ingested(spark, f"{base}/quarantine",
                                    jobs.QUARANTINED_DOCUMENTS).select("seq", "_id",
                                                                       "reject_reason")
    return clean.unionByName(quarantine)


STREAM_VALIDATE_DOCUMENTS_SQL = """
SELECT seq, fullDocument._id AS _id,
  CASE WHEN fullDocument.userId IS NULL OR length(fullDocument.userId) = 0 THEN 'missing_userId'
       WHEN fullDocument.id IS NULL THEN 'missing_id'
       WHEN fullDocument.title IS NULL OR length(fullDocument.title) = 0 THEN 'missing_title'
       WHEN fullDocument.searchType IS NULL OR length(fullDocument.searchType) = 0
            THEN 'missing_searchType'
       WHEN fullDocument.searchType NOT IN ('movie', 'tv', 'person') THEN 'bad_searchType'
       WHEN fullDocument.keyword IS NULL OR length(fullDocument.keyword) = 0
            THEN 'missing_keyword' END AS reject_reason
FROM change_feed WHERE fullDocument IS NOT NULL
"""


def relay_changes(spark: SparkSession, root: str) -> DataFrame:
    """The messages the relay publishes for the whole change feed."""
    base = work_dir(spark, "relay")
    q = jobs.start_relay(_changes(spark, root), f"{base}/topic", f"{base}/checkpoint")
    jobs.run_available_now([q])
    return jobs.read_ingested(spark, f"{base}/topic", jobs.RELAYED_MESSAGES)


def relay_and_ingest_direct(spark: SparkSession, root: str) -> DataFrame:
    """The event table fed straight from the change feed."""
    base = work_dir(spark, "direct-ingest")
    jobs.run_available_now(jobs.start_direct_ingest(
        _changes(spark, root), f"{base}/events", f"{base}/rejects", f"{base}/checkpoints"))
    return jobs.read_ingested(spark, f"{base}/events", jobs.DIRECT_EVENTS)


def search_history_mirror(spark: SparkSession, root: str) -> DataFrame:
    """The current search-history collection, after all changes of the feed."""
    base = work_dir(spark, "mirror")
    jobs.run_available_now([mirror.start_mirror(_changes(spark, root), f"{base}/state",
                                                f"{base}/checkpoint")])
    return mirror.read_mirror(spark, f"{base}/state")


SEARCH_HISTORY_MIRROR_SQL = """
WITH c AS (SELECT *, row_number() OVER (ORDER BY cluster_time, seq) AS place FROM change_feed
           WHERE documentKey IS NOT NULL
             AND operationType IN ('insert', 'update', 'replace', 'delete')),
k AS (SELECT documentKey,
             max(CASE WHEN operationType <> 'delete' AND fullDocument IS NOT NULL THEN place END)
               AS stored,
             max(CASE WHEN operationType <> 'delete' AND fullDocument IS NULL THEN place END)
               AS emptied,
             max(CASE WHEN operationType = 'delete' THEN place END) AS deleted
      FROM c GROUP BY documentKey)
SELECT k.documentKey AS _id, c.fullDocument.userId AS userId, c.fullDocument.id AS id,
       c.fullDocument.image AS image, c.fullDocument.title AS title,
       c.fullDocument.searchType AS searchType, c.fullDocument.createdAt AS createdAt,
       c.fullDocument.keyword AS keyword, COALESCE(k.emptied > k.stored, false) AS stale
FROM k JOIN c ON c.place = k.stored WHERE k.deleted IS NULL OR k.deleted < k.stored
"""
