"""The monthly user profile and its building blocks.

For each user: the number of distinct active days, an activeness score and
the most repeated search cell, then enriched with the cell keyword's
category, the user's demographics and the region of the user's location.

The log is scanned once.  An aggregation reduces it to a row per cell and one
per user and day; windows over a user's rows then count the days and rank the
cells.  Both work on parts whose number grows with the log, so that a task's
memory depends on neither the size of the files nor that of the log.  The top cell per user is kept with a rank filter that Spark plans as a
``WindowGroupLimit``.  A very active user costs its distinct cells and dates,
which the keyword vocabulary and the calendar bound, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchscope.functions import time as T
from searchscope.functions.text import normalise_keyword
from searchscope.operators.dimensions import (bounded_broadcast, dedupe_categories,
                                              estimated_bytes)

CONTEXT_KEYS = ["userid", "keyword", "month", "is_weekend", "time_period"]
KEYWORD_KEYS = ["userid", "keyword", "month"]

PROFILE_COLUMNS = ["location", "userid", "Most_Search", "Number_Active_Date", "Activeness",
                   "month", "is_weekend", "time_period", "TotalSearch", "Rank", "category",
                   "user_name", "age", "gender", "subscription_type", "registration_date",
                   "Region", "Time_Zone"]

# Stored bytes of the log for each part that its rows are dealt into.
PART_BYTES = 2 * 1024 * 1024
# Up to this many parts Spark writes a shuffle straight to disk, without sorting it in memory.
MOST_PARTS = 200


def with_search_features(log: DataFrame, ts: str = "createdat") -> DataFrame:
    """Add weekday, hour, weekend flag, time period, calendar date and month."""
    c = F.col(ts)
    return log.withColumns({
        "Day_of_week": T.day_of_week(c),
        "hour_of_day": T.hour_of_day(c),
        "is_weekend": T.is_weekend(c),
        "time_period": T.time_period(c),
        "activity_date": T.activity_date(c),
        "month": T.activity_month(c),
    })


def _cell_keys(grain: str) -> list[str]:
    if grain == "context":
        return CONTEXT_KEYS
    if grain == "keyword":
        return KEYWORD_KEYS
    raise ValueError(f"unknown grain {grain!r}; use 'context' or 'keyword'")


def _dealt(rows: DataFrame, log: DataFrame, keys: list[str]) -> DataFrame:
    """Deal rows made from ``log`` by ``keys`` into parts small enough to group in memory.

    Grouping where the log is read would hold the groups of a whole file section at once.
    """
    size = estimated_bytes(log)
    if size is None or size >= 1 << 60:  # unknown, as for rows made in Python
        return rows.repartition(*keys)
    parts = max(size // PART_BYTES, log.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(min(parts, MOST_PARTS), *keys)


def active_days(log: DataFrame) -> DataFrame:
    """Distinct non-null calendar dates per user as ``Number_Active_Date``."""
    return (log.select("userid", T.activity_date(F.col("createdat")).alias("d"))
            .groupBy("userid").agg(F.count_distinct("d").alias("Number_Active_Date")))


def _with_active_days(rows: DataFrame, days: DataFrame, keys: list[str]) -> DataFrame:
    """Add the other columns of ``days``, matched on ``keys``; nulls match each other."""
    days = days.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(days, same).drop(*(f"_{k}" for k in keys))


def search_counts(log: DataFrame, grain: str = "context",
                  keyword: Column | None = None) -> DataFrame:
    """``TotalSearch`` per cell, carrying the user's active days and activeness.

    Cells are (userid, keyword, month, is_weekend, time_period) for the
    ``context`` grain and (userid, keyword, month) for the ``keyword`` grain.
    ``keyword`` optionally replaces the keyword column (e.g. normalised).
    """
    keys = _cell_keys(grain)
    c, in_cell = F.col("createdat"), F.col("in_cell")
    # Each search counts in its cell and in its day: a user has a row per cell and one per day.
    rows = (log.select("userid", (F.col("keyword") if keyword is None else keyword)
                       .alias("keyword"), T.activity_month(c).alias("month"),
                       T.is_weekend(c).alias("is_weekend"), T.time_period(c).alias("time_period"),
                       T.activity_date(c).alias("d"),
                       F.explode(F.array(F.lit(True), F.lit(False))).alias("in_cell"))
            .withColumns({k: F.when(in_cell, F.col(k)) for k in keys[1:]}
                         | {"d": F.when(~in_cell, F.col("d"))}))
    rows = (_dealt(rows, log, [*keys, "d"]).groupBy(*keys, "d", "in_cell")
            .agg(F.count(F.lit(1)).alias("TotalSearch")))
    days = F.count("d").over(Window.partitionBy("userid"))
    return (_dealt(rows, log, ["userid"]).withColumn("Number_Active_Date", days).where(in_cell)
            .withColumn("Activeness", T.activeness(F.col("Number_Active_Date")))
            .select(*keys, "Number_Active_Date", "Activeness", "TotalSearch"))


def rank_order(grain: str = "context") -> list[Column]:
    """Count descending, then the cell's other keys ascending with nulls last."""
    return [F.col("TotalSearch").desc()] + [F.col(k).asc_nulls_last()
                                            for k in _cell_keys(grain)[1:]]


def rank_searches(cells: DataFrame, grain: str = "context", k: int | None = None) -> DataFrame:
    """Number each user's cells 1, 2, ... with a fixed tie-break; keep ``Rank <= k``.

    A literal bound lets Spark insert a partial per-user limit before the
    shuffle, so a very active user sends only ``k`` rows per task to the window.
    """
    w = Window.partitionBy("userid").orderBy(*rank_order(grain))
    ranked = cells.withColumn("Rank", F.row_number().over(w))
    return ranked.where(F.col("Rank") <= k) if k is not None else ranked


def prune_and_rename(top: DataFrame) -> DataFrame:
    """Name the kept cell's keyword ``Most_Search`` for the category join."""
    return top.withColumnRenamed("keyword", "Most_Search")


def registration_date(c: Column) -> Column:
    """The trimmed text as a date, else null."""
    return F.trim(c).try_cast("date")


def enrich(top: DataFrame, categories: DataFrame, users: DataFrame,
           regions: DataFrame, category_key: Column | None = None) -> DataFrame:
    """Left-join categories, inner-join users on userid and regions on location.

    The category and region maps are fixed-size and broadcast once their size
    is proven; the user map grows with the user base and is joined by key.
    Every matching map row yields a row, as a relational join does.
    """
    cats = dedupe_categories(categories)
    if category_key is not None:
        cats = (cats.select(category_key.alias("Most_Search"), "category").dropDuplicates())
    users = users.select("userid", "user_name", "age", "gender", "location",
                         "subscription_type",
                         registration_date(F.col("registration_date")).alias("registration_date"))
    regions = regions.select("location", "Region", "Time_Zone")
    return (top.join(bounded_broadcast(cats), "Most_Search", "left")
            .join(users, "userid", "inner")
            .join(bounded_broadcast(regions), "location", "inner"))


def user_profiles(log: DataFrame, categories: DataFrame, users: DataFrame,
                  regions: DataFrame, grain: str = "context",
                  normalise: bool = False) -> DataFrame:
    """The monthly profile: top search cell per user with activity and dimensions.

    ``grain="keyword"`` gives the 16-column form without weekend and period;
    ``normalise=True`` compares keywords and category keys after lower-casing
    and trimming so typed variants count together.
    """
    keyword = normalise_keyword(F.col("keyword")) if normalise else None
    cells = search_counts(log, grain, keyword=keyword)
    top = prune_and_rename(rank_searches(cells, grain, k=1))
    cat_key = normalise_keyword(F.col("Most_Search")) if normalise else None
    out = enrich(top, categories, users, regions, category_key=cat_key)
    columns = [c for c in PROFILE_COLUMNS
               if grain == "context" or c not in ("is_weekend", "time_period")]
    return out.select(*columns)


def preview(profile: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` profile rows by userid, then every other column, nulls last."""
    order = [F.col("userid").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in profile.columns if c != "userid"]
    return profile.orderBy(*order).limit(n)


def activeness_by_month(log: DataFrame) -> DataFrame:
    """Per user and calendar month: active days over 30 and over the month's length."""
    d = T.activity_date(F.col("createdat"))
    days = (log.where(F.col("createdat").isNotNull())
            .select("userid", d.alias("d"))
            .groupBy("userid", F.year("d").alias("year"), F.month("d").alias("month"))
            .agg(F.count_distinct("d").alias("active_days"),
                 F.max(T.days_in_month(F.col("d"))).alias("days_in_month")))
    return days.select(
        "userid", "year", "month", "active_days", "days_in_month",
        T.activeness(F.col("active_days")).alias("activeness_30"),
        T.percent_text(F.col("active_days"), F.col("days_in_month")).alias("activeness_month"))


def unmapped_keywords(log: DataFrame, categories: DataFrame) -> DataFrame:
    """Keywords with no exact category key, with search and user counts."""
    keys = categories.select("Most_Search").where(F.col("Most_Search").isNotNull()).distinct()
    return (log.where(F.col("keyword").isNotNull())
            .join(bounded_broadcast(keys), F.col("keyword") == F.col("Most_Search"), "left_anti")
            .groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("userid").alias("users")))


def users_dropped(log: DataFrame, users: DataFrame, regions: DataFrame) -> DataFrame:
    """Searching users the profile's inner joins drop, with the reason.

    ``no_user`` when the user map lacks the id; ``no_region`` when none of the
    user's map rows has a location present in the region map.
    """
    searchers = log.select("userid").distinct()
    locs = regions.select("location").distinct().withColumn("has_region", F.lit(True))
    per_user = (users.select("userid", "location")
                .join(bounded_broadcast(locs), "location", "left")
                .groupBy("userid")
                .agg(F.max(F.coalesce(F.col("has_region"), F.lit(False))).alias("any_region")))
    return (searchers.join(per_user, "userid", "left")
            .where(~F.coalesce(F.col("any_region"), F.lit(False)))
            .select("userid", F.when(F.col("any_region").isNull(), "no_user")
                    .otherwise("no_region").alias("reason")))


def monthly_profiles(log: DataFrame, categories: DataFrame, users: DataFrame,
                     regions: DataFrame) -> DataFrame:
    """One profile row per user and calendar month of activity.

    Within each (user, year, month): cells are (keyword, weekend, period),
    active days are the month's distinct dates, activeness is given over 30
    days and over the month's true length, and the top cell wins by count,
    then keyword, weekend flag and period ascending with nulls last.  Rows
    without an event time belong to no month.
    """
    c = F.col("createdat")
    d = T.activity_date(c)
    month_keys = ["userid", "year", "month"]
    cell_keys = [*month_keys, "keyword", "is_weekend", "time_period"]
    rows = (log.where(c.isNotNull())
            .select("userid", F.year(d).alias("year"), F.month(d).alias("month"), "keyword",
                    T.is_weekend(c).alias("is_weekend"), T.time_period(c).alias("time_period")))
    cells = (_dealt(rows, log, cell_keys).groupBy(*cell_keys)
             .agg(F.count(F.lit(1)).alias("TotalSearch")))
    order = [F.col("TotalSearch").desc()] + [F.col(k).asc_nulls_last()
                                             for k in ("keyword", "is_weekend", "time_period")]
    ranked = _dealt(cells, log, month_keys).withColumn("Rank", F.row_number().over(
        Window.partitionBy(*month_keys).orderBy(*order)))
    days = activeness_by_month(log).select(
        *month_keys, F.col("active_days").alias("Number_Active_Date"),
        F.col("activeness_30").alias("Activeness"),
        F.col("activeness_month").alias("Activeness_month"))
    top = (_with_active_days(ranked.where(F.col("Rank") <= 1), days, month_keys)
           .withColumnRenamed("keyword", "Most_Search"))
    out = enrich(top, categories, users, regions)
    return out.select("location", "userid", "year", "month", "Most_Search",
                      "Number_Active_Date", "Activeness", "Activeness_month", "is_weekend",
                      "time_period", "TotalSearch", "Rank", "category", "user_name", "age",
                      "gender", "subscription_type", "registration_date", "Region", "Time_Zone")
