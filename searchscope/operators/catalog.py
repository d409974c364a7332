"""Catalog results: the three item shapes, display rules and list statistics.

The remote catalog returns ranked lists whose items name their fields by
kind (movie, tv, person).  These operators work on a table of fetched
lists, so the same rules the website applies per request run over every
list at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchscope.functions.text import capitalise_first, nonempty, normalise_keyword

SEARCH_ROUTES = ["/api/v1/search/movie", "/api/v1/search/tv", "/api/v1/search/person"]
OVERVIEW_LIMIT = 200


def item_image(kind: str = "searchType"):
    return F.when(F.col(kind) == "person", F.col("profile_path")).otherwise(F.col("poster_path"))


def item_title(kind: str = "searchType"):
    return F.when(F.col(kind) == "movie", F.col("title")).otherwise(F.col("name"))


def unify_catalog(results: DataFrame) -> DataFrame:
    """Movie, tv and person results mapped onto (id, image, title, searchType)."""
    return (results.where(F.col("searchType").isin("movie", "tv", "person"))
            .select("snapshot_id", "position", "list_name", "id",
                    item_image().alias("image"), item_title().alias("title"), "searchType"))


def with_artwork(results: DataFrame) -> DataFrame:
    """Results the site displays: 'similar' lists need a poster, others any artwork."""
    similar = (F.col("list_name") == "similar") & F.col("poster_path").isNotNull()
    other = (F.col("list_name") != "similar") & F.coalesce(
        nonempty(F.col("poster_path")), nonempty(F.col("profile_path"))).isNotNull()
    return results.where(similar | other)


def pick_one(results: DataFrame, seed: str, list_name: str = "trending") -> DataFrame:
    """One reproducible random item per fetched list.

    The item with the smallest MD5 of ``seed|id`` wins (then the smaller
    position), a per-group minimum that needs no shuffle of whole lists.
    """
    digest = F.md5(F.concat(F.lit(seed), F.lit("|"), F.col("id").cast("string")))
    pick = F.struct(digest.alias("d"), F.col("position").alias("p"),
                    F.col("searchType").alias("searchType"), F.col("id").alias("id"),
                    F.coalesce(nonempty(F.col("title")), F.col("name")).alias("title"))
    return (results.where(F.col("list_name") == list_name)
            .groupBy("snapshot_id").agg(F.min(pick).alias("_m"))
            .select("snapshot_id", "_m.searchType", F.col("_m.p").alias("position"),
                    "_m.id", "_m.title"))


def catalog_report(results: DataFrame) -> DataFrame:
    """Display fields: title, release year and long date, rating, synopsis, list label."""
    date = F.coalesce(nonempty(F.col("release_date")), nonempty(F.col("first_air_date")))
    parsed = F.try_to_date(date, "yyyy-MM-dd")
    overview = F.col("overview")
    return results.select(
        "snapshot_id", "position",
        F.coalesce(nonempty(F.col("title")), F.col("name")).alias("display_title"),
        F.substring_index(date, "-", 1).alias("year"),
        F.date_format(parsed, "MMMM d, yyyy").alias("long_date"),
        F.when(F.col("adult"), "18+").otherwise("PG-13").alias("rating"),
        F.when(F.length(overview) <= OVERVIEW_LIMIT, overview)
        .otherwise(F.concat(F.substring(overview, 1, OVERVIEW_LIMIT), F.lit("...")))
        .alias("overview_short"),
        capitalise_first(F.regexp_replace("list_name", "_", " ")).alias("list_label"))


def item_appearances(results: DataFrame) -> DataFrame:
    """How often and how high each item appears across the browse lists."""
    return (results.where(F.col("list_name") != "search")
            .groupBy("searchType", "id")
            .agg(F.count_distinct("snapshot_id").alias("lists"),
                 F.count_distinct("list_name").alias("list_names"),
                 F.min("position").alias("best_position"),
                 F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")))


def search_requests(requests: DataFrame) -> DataFrame:
    """Search calls with the search type taken from the route's last segment."""
    return (requests.where((F.col("method") == "GET") & F.col("route").isin(*SEARCH_ROUTES))
            .withColumn("searchType", F.substring_index("route", "/", -1)))


def search_lists(results: DataFrame) -> DataFrame:
    return results.where(F.col("list_name") == "search")


def search_success_rate(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Share of search requests per type and day that returned any result."""
    answered = (search_lists(results).select(F.col("snapshot_id").alias("_s")).distinct()
                .withColumn("_hit", F.lit(1)))
    return (search_requests(requests)
            .join(answered, F.col("request_id") == F.col("_s"), "left")
            .groupBy("searchType", F.to_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count("_hit").alias("with_results"))
            .withColumn("rate", F.col("with_results") / F.col("requests")))


def resolve_searches(requests: DataFrame, results: DataFrame, accounts: DataFrame) -> DataFrame:
    """History entries the site logs: first hit of each answered search by a known user."""
    hits = (search_lists(results).groupBy("snapshot_id")
            .agg(F.min(F.struct("position", "id", "poster_path", "profile_path", "title",
                                "name")).alias("h")))
    users = accounts.select(F.col("_id").alias("_account"))
    asked = (search_requests(requests).where(F.col("userId").isNotNull())
             .join(users, F.col("userId") == F.col("_account"), "left_semi"))
    joined = asked.join(hits, F.col("request_id") == F.col("snapshot_id"), "inner")
    return joined.select(
        "request_id", "userId", F.col("h.id").alias("id"),
        F.when(F.col("searchType") == "person", F.col("h.profile_path"))
        .otherwise(F.col("h.poster_path")).alias("image"),
        F.when(F.col("searchType") == "movie", F.col("h.title"))
        .otherwise(F.col("h.name")).alias("title"),
        "searchType", F.col("query").alias("keyword"),
        F.col("requested_at").alias("createdAt"))


def failing_queries(requests: DataFrame, results: DataFrame, within_minutes: int = 30
                    ) -> DataFrame:
    """Queries that found nothing, and what the same users asked next with success.

    Queries are compared trimmed and in lower case.  A failed request's rewrite is the user's next
    request of that type, if it follows within ``within_minutes``, a divisor of 60, asks something
    else and finds a result.  The commonest rewrite becomes the query's suggestion.

    The next request lies in the same clock slot of that length or in the following one, so no
    step puts more of a user's requests in order than one slot holds.
    """
    found = search_lists(results).select(F.col("snapshot_id").alias("request_id")).distinct()
    time = F.col("requested_at")
    minute = F.datediff(F.to_date(time), F.lit("1970-01-01")) * 1440 + F.hour(time) * 60 \
        + F.minute(time)
    asked = (search_requests(requests)
             .withColumn("query", normalise_keyword(F.col("query"))).where(F.length("query") > 0)
             .join(found.withColumn("_found", F.lit(True)), "request_id", "left")
             .select("request_id", "requested_at", "userId", "searchType", "query",
                     F.col("_found").isNull().alias("failed"),
                     F.floor(minute / within_minutes).cast("long").alias("slot")))
    counts = asked.groupBy("searchType", "query").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("failed"),
        F.count_distinct(F.when(F.col("failed"), F.col("userId"))).alias("users"))
    request = F.struct("requested_at", "request_id", "query", "failed")
    signed_in = asked.where(F.col("userId").isNotNull())
    slot = ["userId", "searchType", "slot"]
    opening = (signed_in.groupBy(*slot).agg(F.min(request).alias("opening"))
               .withColumn("slot", F.col("slot") - 1))
    order = Window.partitionBy(*slot).orderBy("requested_at", "request_id")
    followed = (signed_in.withColumn("next", F.lead(request).over(order)).where("failed")
                .join(opening, slot, "left")
                .withColumn("next", F.coalesce("next", "opening")))
    limit = F.col("requested_at") + F.make_dt_interval(mins=F.lit(within_minutes))
    rewrites = (followed.where((F.col("next.requested_at") <= limit) & ~F.col("next.failed")
                               & (F.col("next.query") != F.col("query")))
                .groupBy("searchType", "query", F.col("next.query").alias("rewrite"))
                .agg(F.count(F.lit(1)).alias("n"))
                .groupBy("searchType", "query")
                .agg(F.min(F.struct(-F.col("n"), "rewrite")).alias("best")))
    return (counts.where(F.col("failed") > 0).join(rewrites, ["searchType", "query"], "left")
            .select("searchType", "query", "requests", "failed", "users",
                    F.col("best.rewrite").alias("suggestion")))
