"""Search-history maintenance over the whole collection.

The website validates, lists and deletes history entries one request at a
time; here each of those rules runs over a table of documents and a table
of requests, with joins in place of per-request lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from searchscope.functions.text import capitalise_first, is_blank
from searchscope.functions.time import wall_clock
from searchscope.operators.ordering import number_within
from searchscope.schemas import HISTORY_ENTRY, SEARCH_DOCUMENT

SEARCH_TYPES = ["movie", "tv", "person"]
DOCUMENT_COLUMNS = ["_id", "userId", "id", "image", "title", "searchType", "createdAt", "keyword"]
HISTORY_ROUTE = "/api/v1/search/history"


def document_reject_reason(doc: str | None = None):
    """First failing schema rule of a search document, or null when valid."""
    def c(name):
        return F.col(f"{doc}.{name}") if doc else F.col(name)
    return (F.when(is_blank(c("userId")), "missing_userId")
            .when(c("id").isNull(), "missing_id")
            .when(is_blank(c("title")), "missing_title")
            .when(is_blank(c("searchType")), "missing_searchType")
            .when(~c("searchType").isin(*SEARCH_TYPES), "bad_searchType")
            .when(is_blank(c("keyword")), "missing_keyword"))


def validate_searches(docs: DataFrame, now: dt.datetime) -> DataFrame:
    """Every document with ``reject_reason``; a null ``createdAt`` defaults to ``now``."""
    return docs.select(
        *[F.coalesce(F.col("createdAt"), wall_clock(now)).alias("createdAt")
          if c == "createdAt" else F.col(c) for c in DOCUMENT_COLUMNS],
        document_reject_reason().alias("reject_reason"))


def write_validated(validated: DataFrame, path: str) -> None:
    """Write valid documents and the quarantine in one pass.

    ``<path>/status=clean`` holds the valid documents and
    ``<path>/status=quarantine`` the rejects with their reason.  The folder
    must not exist yet; earlier output is never replaced.
    """
    (validated.withColumn("status", F.when(F.col("reject_reason").isNull(), "clean")
                          .otherwise("quarantine"))
     .write.mode("errorifexists").partitionBy("status").parquet(path))


def read_validated(spark: SparkSession, path: str) -> DataFrame:
    """Both tables written by ``write_validated``; a filter on status reads only one."""
    schema = StructType(SEARCH_DOCUMENT.fields + [StructField("reject_reason", StringType()),
                                                  StructField("status", StringType())])
    return spark.read.schema(schema).parquet(path)


def clean_documents(spark: SparkSession, path: str) -> DataFrame:
    """The clean table written by ``write_validated``: valid documents only."""
    return read_validated(spark, path).where("status = 'clean'").select(*DOCUMENT_COLUMNS)


def quarantined_documents(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table written by ``write_validated``: rejects with their reason."""
    return read_validated(spark, path).where("status = 'quarantine'").select(
        *DOCUMENT_COLUMNS, "reject_reason")


def known_user_searches(docs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Documents whose user has an account."""
    ids = accounts.select(F.col("_id").alias("_account"))
    return docs.join(ids, F.col("userId") == F.col("_account"), "left_semi")


def unknown_user_searches(docs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Documents whose user has no account, null users included."""
    ids = accounts.select(F.col("_id").alias("_account"))
    return docs.join(ids, F.col("userId") == F.col("_account"), "left_anti")


def history_requests(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("method") == "GET") & (F.col("route") == HISTORY_ROUTE)
                          & F.col("userId").isNotNull())


def delete_requests(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("method") == "DELETE") & (F.col("route") == HISTORY_ROUTE)
                          & F.col("userId").isNotNull() & F.col("item_id").isNotNull())


def user_history(docs: DataFrame, users: DataFrame) -> DataFrame:
    """All documents of the given users (a table with a ``userId`` column)."""
    wanted = users.select(F.col("userId").alias("_wanted")).distinct()
    return docs.join(wanted, F.col("userId") == F.col("_wanted"), "left_semi")


def delete_history(docs: DataFrame, requests: DataFrame, all_matches: bool = False,
                   target_rows: int = 2_000_000) -> DataFrame:
    """Apply delete requests to the collection.

    Each request removes the oldest remaining entry of its (user, item), by
    ``createdAt`` with nulls last and then ``_id``; ``all_matches=True``
    removes every entry of a requested (user, item), as the history page shows.
    """
    deletes = delete_requests(requests)
    if all_matches:
        keys = deletes.select(F.col("userId").alias("_u"), F.col("item_id").alias("_i"))
        return docs.join(keys, (F.col("userId") == F.col("_u")) & (F.col("id") == F.col("_i")),
                         "left_anti")
    counts = (deletes.groupBy(F.col("userId").alias("_u"), F.col("item_id").alias("_i"))
              .agg(F.count(F.lit(1)).alias("_n")))
    matched = docs.join(counts, (F.col("userId") == F.col("_u")) & (F.col("id") == F.col("_i")),
                        "inner")
    # Only requested (user, item) keys are numbered; a key holding a large
    # share of the collection is split into time ranges, not sent to one task.
    numbered = number_within(matched, ["userId", "id"], "createdAt", [F.col("_id").asc()],
                             newest_first=False, target_rows=target_rows, name="_rn")
    removed = numbered.where(F.col("_rn") <= F.col("_n")).select(F.col("_id").alias("_gone"))
    return docs.join(removed, F.col("_id") == F.col("_gone"), "left_anti")


def nest_history(accounts: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per account with its searches embedded, oldest first.

    Entries are sorted by ``createdAt`` (nulls last) and then ``_id``; an
    account without searches gets an empty list.  Sorting happens per
    (user, day) first, spread over tasks; the per-user step then only orders
    at most one sorted run per day and concatenates them, so a very active
    user's history is not sorted in one task.  The result row itself still
    holds the user's whole history, as the nested shape requires.
    """
    entry = F.struct(*[F.col(f.name) for f in HISTORY_ENTRY.fields])
    key = F.struct(F.col("createdAt").isNull().alias("k0"), F.col("createdAt").alias("k1"),
                   F.col("_id").alias("k2"), entry.alias("e"))
    day = F.struct(F.col("createdAt").isNull().alias("d0"),
                   F.to_date("createdAt").alias("d1"))
    runs = (docs.where(F.col("userId").isNotNull())
            .groupBy(F.col("userId").alias("_owner"), day.alias("_day"))
            .agg(F.sort_array(F.collect_list(key)).alias("_run")))
    lists = (runs.groupBy("_owner")
             .agg(F.sort_array(F.collect_list(F.struct("_day", "_run"))).alias("_runs"))
             .select("_owner", F.flatten(F.transform("_runs", lambda r: r["_run"]))
                     .alias("_sorted")))
    empty = F.array().cast(ArrayType(HISTORY_ENTRY))
    return (accounts.join(lists, F.col("_id") == F.col("_owner"), "left")
            .select("_id", "username", "email", "image",
                    F.coalesce(F.transform("_sorted", lambda x: x["e"]), empty)
                    .alias("searchHistory")))


def flatten_history(nested: DataFrame) -> DataFrame:
    """One row per embedded search, the owner's ``_id`` as ``userId``."""
    return nested.select(F.col("_id").alias("userId"),
                         F.explode("searchHistory").alias("h")).select("userId", "h.*")


def history_report(docs: DataFrame, image_base: str) -> DataFrame:
    """Display fields of the history page: readable date, type label, image address."""
    return docs.select(
        "_id", "title",
        F.date_format("createdAt", "MMM d, yyyy").alias("date_text"),
        capitalise_first(F.col("searchType")).alias("type_label"),
        F.concat(F.lit(image_base), F.col("image")).alias("image_url"))
