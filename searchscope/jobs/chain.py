"""The whole way from the change feed to the published profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchscope.jobs.export import export_incremental
from searchscope.jobs.profile import write_profiles
from searchscope.jobs.publish import publish_profiles
from searchscope.jobs.store import CheckpointStore
from searchscope.operators.cursor import EXPORT_JOB
from searchscope.operators.profile import user_profiles
from searchscope.sources.files import read_search_log_csv
from searchscope.streaming import jobs
from searchscope.streaming.sources import read_topic

TOPIC = "searches"


def topic_records(changes: DataFrame) -> DataFrame:
    """The relay's messages as records of a stored topic; the feed's position is the offset."""
    return jobs.relay_messages(changes).select(
        F.lit(TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.localtimestamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"))


def feed_to_profiles(spark: SparkSession, changes: DataFrame,
                     maps: tuple[DataFrame, DataFrame, DataFrame], root: str, run_date: dt.date,
                     warehouse: dict[str, str], warehouse_format: str = "parquet",
                     event_format: str = "parquet") -> int:
    """Relay, ingest, export, profile and publish what is new in the feed; returns the rows exported.

    Everything lies under ``root``: the topic, the event table and its rejects, the daily exports,
    the run month's profile, and the checkpoints by which each step goes on where it stopped.  The
    export follows the time of arrival, so events that come late are exported too.  Without a new
    export nothing is profiled or published again.
    """
    marks = f"{root}/checkpoints"
    jobs.run_available_now([jobs.start_relay(changes, f"{root}/topic", f"{marks}/relay",
                                             messages=topic_records)])
    jobs.run_available_now(jobs.start_ingest(
        read_topic(spark, f"{root}/topic"), f"{root}/events", f"{root}/rejects",
        f"{marks}/ingest", fmt=event_format))
    store = CheckpointStore(spark, f"{marks}/export")
    batch, _ = export_incremental(spark, jobs.read_ingested(spark, f"{root}/events",
                                                            fmt=event_format),
                                  store, f"{root}/exports", run_date,
                                  cursor="cassandra_timestamp")
    if batch is None:
        return 0
    log = read_search_log_csv(spark, f"{root}/exports", run_date.month)
    write_profiles(user_profiles(log, *maps), f"{root}/profiles", run_date.month)
    publish_profiles(spark, f"{root}/profiles", run_date.month, warehouse_format, warehouse)
    return store.commits(EXPORT_JOB).where(F.col("batch_id") == batch.batch_id).first()[
        "num_records_processed"]
