"""Search-activity analytics over the whole log.

Aggregations first reduce the log to small keyed partials (user-day,
keyword-day, user-month) with map-side combining, so a very active user or
a very popular keyword is bounded by its distinct keys, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchscope.functions import time as T
from searchscope.functions.text import normalise_keyword
from searchscope.operators.dimensions import bounded_broadcast, dedupe_categories


def daily_active_users(log: DataFrame) -> DataFrame:
    """Searches, distinct users and first-time searchers per calendar day."""
    user_days = (log.where(F.col("createdat").isNotNull())
                 .groupBy("userid", T.activity_date(F.col("createdat")).alias("day"))
                 .agg(F.count(F.lit(1)).alias("n")))
    first_day = F.min("day").over(Window.partitionBy("userid"))
    flagged = user_days.withColumn("is_new", (F.col("day") == first_day).cast("long"))
    return (flagged.groupBy("day")
            .agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("users"),
                 F.sum("is_new").alias("new_users")))


def keyword_daily_trend(log: DataFrame) -> DataFrame:
    """Searches and searchers per keyword and day, ranked within the day."""
    per = (log.where(F.col("keyword").isNotNull() & F.col("createdat").isNotNull())
           .groupBy("keyword", T.activity_date(F.col("createdat")).alias("day"))
           .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("userid").alias("users")))
    w = Window.partitionBy("day").orderBy(F.col("searches").desc(), F.col("keyword").asc())
    return per.withColumn("day_rank", F.row_number().over(w))


def time_period_mix(log: DataFrame) -> DataFrame:
    """Searches and searchers per search type, weekend flag and time of day."""
    c = F.col("createdat")
    return (log.groupBy("searchtype", T.is_weekend(c).alias("is_weekend"),
                        T.time_period(c).alias("time_period"))
            .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("userid").alias("users")))


def category_region_monthly(log: DataFrame, categories: DataFrame, users: DataFrame,
                            regions: DataFrame) -> DataFrame:
    """Monthly searches and searchers per (Region, category) reached by each search.

    Each search reaches the distinct categories of its keyword and the
    distinct regions of its user's locations; a step with no match reaches
    null.  The log is first reduced to (user, keyword, month) counts, so the
    joins see partials rather than raw rows.
    """
    d = T.activity_date(F.col("createdat"))
    partial = (log.where(F.col("createdat").isNotNull())
               .groupBy("userid", "keyword", F.year(d).alias("year"), F.month(d).alias("month"))
               .agg(F.count(F.lit(1)).alias("n")))
    cats = dedupe_categories(categories).withColumnRenamed("Most_Search", "keyword")
    locs = regions.select("location", "Region").distinct()
    user_regions = (users.select("userid", "location").distinct()
                    .join(bounded_broadcast(locs), "location", "left")
                    .select("userid", "Region").distinct())
    reached = (partial.join(bounded_broadcast(cats), "keyword", "left")
               .join(user_regions, "userid", "left"))
    return (reached.groupBy("year", "month", "Region", "category")
            .agg(F.sum("n").alias("searches"), F.count_distinct("userid").alias("users")))


def subscription_engagement(log: DataFrame, users: DataFrame) -> DataFrame:
    """Searching users, searches and mean active days per subscription tier."""
    per_user = (log.groupBy("userid")
                .agg(F.count(F.lit(1)).alias("searches"),
                     F.count_distinct(T.activity_date(F.col("createdat"))).alias("days")))
    tiers = users.select("userid", "subscription_type").distinct()
    return (per_user.join(tiers, "userid", "left")
            .groupBy("subscription_type")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("searches").alias("searches"),
                 F.avg("days").alias("avg_active_days")))


def top_searchers(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most searches and their share of all searches.

    A distributed top-k keeps only ``k`` rows per task; the total is a scalar
    subquery over the same scan.
    """
    total = log.select(F.count(F.lit(1))).scalar()
    top = (log.groupBy("userid").agg(F.count(F.lit(1)).alias("searches"))
           .orderBy(F.col("searches").desc(), F.col("userid").asc()).limit(k))
    w = Window.orderBy(F.col("searches").desc(), F.col("userid").asc())
    return top.select(F.row_number().over(w).alias("rank"), "userid", "searches",
                      (F.col("searches") / total).alias("share"))


def registration_cohort_activity(log: DataFrame, users: DataFrame) -> DataFrame:
    """Active users and searches of each registration-month cohort, month by month."""
    signup_day = F.try_to_date(F.regexp_replace("registration_date", r"^\s+|\s+$", ""), "yyyy-MM-dd")
    cohorts = users.select("userid", F.date_format(signup_day, "yyyy-MM").alias("cohort")
                           ).distinct()
    d = T.activity_date(F.col("createdat"))
    monthly = (log.where(F.col("createdat").isNotNull())
               .groupBy("userid", F.year(d).alias("year"), F.month(d).alias("month"))
               .agg(F.count(F.lit(1)).alias("n")))
    return (monthly.join(cohorts, "userid", "inner")
            .groupBy("cohort", "year", "month")
            .agg(F.count_distinct("userid").alias("active_users"), F.sum("n").alias("searches")))


def archive_partition_counts(log: DataFrame) -> DataFrame:
    """Rows and users per (year, month, day) partition a full archive would hold."""
    d = T.activity_date(F.col("createdat"))
    return (log.groupBy(F.year(d).alias("year"), F.month(d).alias("month"),
                        F.dayofmonth(d).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("userid").alias("users")))


def redelivered_searches(log: DataFrame) -> DataFrame:
    """Payloads stored more than once with different ingest times."""
    return (log.groupBy("userid", "createdat", "keyword", "searchtype")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("cassandra_timestamp").alias("ingest_times"),
                 F.min("cassandra_timestamp").alias("first_ingest"),
                 F.max("cassandra_timestamp").alias("last_ingest"))
            .where(F.col("ingest_times") > 1))


def keyword_variant_groups(log: DataFrame) -> DataFrame:
    """Typed variants that keyword normalisation (lower-case, trim) merges.

    One row per normalised keyword with at least two raw forms: how many
    forms, their searches and searchers, and the most searched form (ties to
    the smaller text).
    """
    norm = normalise_keyword(F.col("keyword"))
    per_form = (log.where(F.col("keyword").isNotNull())
                .groupBy(norm.alias("normalised"), "keyword")
                .agg(F.count(F.lit(1)).alias("n")))
    users = (log.where(F.col("keyword").isNotNull())
             .groupBy(norm.alias("normalised"))
             .agg(F.count_distinct("userid").alias("users")))
    groups = (per_form.groupBy("normalised")
              .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("searches"),
                   F.min(F.struct((-F.col("n")).alias("neg"), F.col("keyword").alias("k")))
                   .alias("_top"))
              .where(F.col("variants") > 1))
    return (groups.join(users, "normalised")
            .select("normalised", "variants", "searches", "users",
                    F.col("_top.k").alias("top_variant")))


def ingest_lag_daily(log: DataFrame) -> DataFrame:
    """Per event day: rows stored behind their event time (a clock offset), rows
    stored more than an hour after it (late arrival) and the lag's mean and maximum."""
    from searchscope.operators.ordering import micros

    lag = (micros("cassandra_timestamp") - micros("createdat")) / F.lit(1_000_000.0)
    return (log.where(F.col("createdat").isNotNull() & F.col("cassandra_timestamp").isNotNull())
            .groupBy(T.activity_date(F.col("createdat")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum((lag < 0).cast("long")).alias("behind_rows"),
                 F.sum((lag > 3600).cast("long")).alias("late_rows"),
                 F.avg(lag).alias("avg_lag_seconds"), F.max(lag).alias("max_lag_seconds")))
