"""A current copy of the search-history collection, kept from its change feed.

Changes can arrive in any order, late or repeatedly.  What a change does to a document depends only
on three things: the document's latest stored version, its latest deletion and the latest change
that named no content.  Each micro-batch is therefore reduced to these three per document and added
to the copy's table; reading takes the latest of each again.  A batch that is written twice changes
nothing, and no batch has to wait for an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from searchscope.schemas import SEARCH_DOCUMENT

PLACE = StructType([StructField("cluster_time", TimestampNTZType(), True),
                    StructField("seq", LongType(), True)])
VERSION = StructType(PLACE.fields + [StructField("fullDocument", SEARCH_DOCUMENT, True)])
MIRROR_STATE = StructType([
    StructField("documentKey", StringType(), True), StructField("stored", VERSION, True),
    StructField("emptied", PLACE, True), StructField("deleted", PLACE, True)])
MIRRORED_DOCUMENTS = StructType(SEARCH_DOCUMENT.fields
                                + [StructField("stale", BooleanType(), True)])
STORING = ["insert", "update", "replace"]


def reduce_changes(changes: DataFrame) -> DataFrame:
    """Per document: its latest version, latest change without content and latest deletion."""
    storing = F.col("operationType").isin(*STORING)
    place = F.struct("cluster_time", "seq")
    return (changes.where(F.col("documentKey").isNotNull()).groupBy("documentKey").agg(
        F.max(F.when(storing & F.col("fullDocument").isNotNull(),
                     F.struct("cluster_time", "seq", "fullDocument"))).alias("stored"),
        F.max(F.when(storing & F.col("fullDocument").isNull(), place)).alias("emptied"),
        F.max(F.when(F.col("operationType") == "delete", place)).alias("deleted")))


def _after(later: str, earlier: str) -> Column:
    """Whether one change came after another; false if it never came."""
    own = F.struct(f"{earlier}.cluster_time", f"{earlier}.seq")
    return F.coalesce(F.col(later) > own, F.lit(False))


def current_documents(state: DataFrame) -> DataFrame:
    """The collection's documents after all changes, from any number of reduced batches.

    ``stale`` marks documents that a later change touched without giving their new content.
    """
    latest = state.groupBy("documentKey").agg(*[F.max(name).alias(name)
                                                for name in ("stored", "emptied", "deleted")])
    document = [F.col(f"stored.fullDocument.{name}").alias(name)
                for name in SEARCH_DOCUMENT.names if name != "_id"]
    return (latest.where(F.col("stored").isNotNull() & ~_after("deleted", "stored"))
            .select(F.col("documentKey").alias("_id"), *document,
                    _after("emptied", "stored").alias("stale")))


def start_mirror(changes: DataFrame, state_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Apply the change feed to the copy whose table lies at ``state_path``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        reduce_changes(batch).write.mode("append").parquet(state_path)

    return (changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_mirror(spark: SparkSession, state_path: str) -> DataFrame:
    """The current copy; fails before the first batch."""
    return current_documents(spark.read.schema(MIRROR_STATE).parquet(state_path))


def compact_mirror(spark: SparkSession, state_path: str, compacted_path: str) -> None:
    """Write the copy's table anew with one row per document.

    A stream that continues with the new path, and its old checkpoint, keeps the copy whole."""
    state = spark.read.schema(MIRROR_STATE).parquet(state_path)
    (state.groupBy("documentKey").agg(*[F.max(name).alias(name)
                                        for name in ("stored", "emptied", "deleted")])
     .write.parquet(compacted_path))
