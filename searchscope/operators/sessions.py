"""Search sessions: a user's searches without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30


def search_sessions(log: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session: its bounds, searches, distinct keywords and length in whole seconds.

    A session goes on while the user's next search comes at most ``gap_minutes`` later, a divisor
    of 60.  Rows equal in user, time, keyword and type are one search.

    Searches within one clock slot of that length always belong together, so the log is first
    reduced to slots.  Only these, at most 48 a day for half hours, are put in order per user,
    however much a user searches.
    """
    time = F.col("createdat")
    day = F.to_date(time).alias("day")
    slot = F.floor((F.hour(time) * 60 + F.minute(time)) / gap_minutes).cast("int").alias("slot")
    searches = log.select("userid", "createdat", "keyword", "searchtype").distinct()
    # Per keyword first, so that neither the slots nor the keywords read all searches again.
    cells = (searches.groupBy("userid", day, slot, "keyword")
             .agg(F.count(F.lit(1)).alias("n"), F.min("createdat").alias("first"),
                  F.max("createdat").alias("last")))
    slots = (cells.groupBy("userid", "day", "slot")
             .agg(F.min("first").alias("first"), F.max("last").alias("last")))
    order = Window.partitionBy("userid").orderBy("first")
    pause = F.make_dt_interval(mins=F.lit(gap_minutes))
    follows = F.coalesce(F.col("first") <= F.lag("last").over(order) + pause, F.lit(False))
    numbered = (slots.withColumn("opens", F.when(~follows, F.col("first")))
                .withColumn("session_start", F.last("opens", ignorenulls=True).over(order)))
    sessions = (cells.join(numbered.select("userid", "day", "slot", "session_start"),
                           ["userid", "day", "slot"])
                # A keyword's cells are merged before its session counts it.
                .groupBy("userid", "session_start", "keyword")
                .agg(F.sum("n").alias("n"), F.max("last").alias("last"))
                .groupBy("userid", "session_start")
                .agg(F.max("last").alias("session_end"), F.sum("n").alias("searches"),
                     F.count("keyword").alias("keywords")))
    return sessions.select(
        "userid", "session_start", "session_end", "searches", "keywords",
        F.expr("(session_end - session_start) div INTERVAL '1' SECOND").alias("seconds"))
