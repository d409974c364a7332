"""Month-to-month changes of the user base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchscope.operators.dimensions import bounded_broadcast


def month_text(c: Column) -> Column:
    return F.date_format(F.to_date(c), "yyyy-MM")


def user_months(log: DataFrame, categories: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user and month with searches: active days, the top keyword's category and the
    subscription, both from that month's maps; of several map rows the smallest value counts."""
    month = month_text(F.col("createdat")).alias("month")
    days = log.groupBy("userid", month).agg(
        F.count_distinct(F.to_date("createdat")).alias("active_days"))
    top = (log.where(F.col("keyword").isNotNull()).groupBy("userid", month, "keyword")
           .agg(F.count(F.lit(1)).alias("n"))
           .groupBy("userid", "month").agg(F.min(F.struct(-F.col("n"), "keyword")).alias("top"))
           .select("userid", "month", F.col("top.keyword").alias("keyword")))
    category = (categories.groupBy(F.col("map_month").alias("month"),
                                   F.col("Most_Search").alias("keyword"))
                .agg(F.min("category").alias("category")))
    subscription = (users.groupBy(F.col("map_month").alias("month"), "userid")
                    .agg(F.min("subscription_type").alias("subscription_type")))
    return (days.join(top, ["userid", "month"], "left")
            .join(bounded_broadcast(category), ["month", "keyword"], "left")
            .join(subscription, ["userid", "month"], "left")
            .select("userid", "month", "active_days", "category", "subscription_type"))


def user_month_changes(log: DataFrame, categories: DataFrame, users: DataFrame) -> DataFrame:
    """Every user's month beside the month before, from the first search to the log's last month.

    A month without searches has a row if the month before had some; the user is then ``lost``.
    Otherwise the user is ``kept``, ``back`` after a pause, or ``new``.
    """
    months = user_months(log, categories, users)
    values = ["active_days", "category", "subscription_type"]
    here = F.struct(*values)
    first = F.min("month").over(Window.partitionBy("userid"))  # a row per month of activity
    months = months.select("userid", "month", here.alias("now"), first.alias("first_month"))
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1),
                              "yyyy-MM")
    none = F.lit(None)
    own = months.select("userid", "month", "now", none.cast(months.schema["now"].dataType)
                        .alias("before"), "first_month")
    next_one = months.select("userid", following.alias("month"), none.cast(
        months.schema["now"].dataType).alias("now"), F.col("now").alias("before"), "first_month")
    rows = (own.unionByName(next_one).groupBy("userid", "month")
            .agg(F.max("now").alias("now"), F.max("before").alias("before"),
                 F.min("first_month").alias("first_month")))
    last = log.agg(month_text(F.max("createdat"))).scalar()
    status = (F.when(F.col("now").isNull(), "lost").when(F.col("before").isNotNull(), "kept")
              .when(F.col("month") == F.col("first_month"), "new").otherwise("back"))
    return (rows.where(F.col("month") <= last)
            .select("userid", "month", status.alias("status"),
                    F.coalesce("now.active_days", F.lit(0)).alias("active_days"),
                    F.coalesce("before.active_days", F.lit(0)).alias("prev_active_days"),
                    F.col("now.category").alias("category"),
                    F.col("before.category").alias("prev_category"),
                    F.col("now.subscription_type").alias("subscription_type"),
                    F.col("before.subscription_type").alias("prev_subscription_type")))


def details_history(users: DataFrame) -> DataFrame:
    """The months in which each user's details were valid, from one map version per ``map_month``.

    One row per details (all other columns, nulls being equal) and unbroken run of versions that
    hold them; ``is_current`` if the run reaches the last version.  Repeated rows count once.  Only
    the names of the versions, one a month, are listed on the driver.
    """
    versions = sorted(r[0] for r in users.select("map_month").distinct().collect())
    names = F.array(*map(F.lit, versions)).cast("array<string>")
    details = [c for c in users.columns if c != "map_month"]
    held = users.groupBy(*details).agg(
        F.array_sort(F.collect_set(F.array_position(names, F.col("map_month")))).alias("held"))

    def edges(step: int) -> Column:
        """Places of versions whose neighbour in this direction lacks the details."""
        return F.filter("held", lambda place: ~F.array_contains("held", place + step))

    runs = held.select(*details, F.explode(F.zip_with(edges(-1), edges(1), lambda first, last: (
        F.struct(first.alias("first"), last.alias("last"))))).alias("run"))
    return runs.select(*details, F.get(names, F.col("run.first").cast("int") - 1).alias("first_month"),
                       F.get(names, F.col("run.last").cast("int") - 1).alias("last_month"),
                       (F.col("run.last") == len(versions)).alias("is_current"))
