"""Completions for a search box, from what people searched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def search_suggestions(log: DataFrame, longest: int = 20, k: int = 10) -> DataFrame:
    """For each search type and typed beginning, the ``k`` keywords that most users searched.

    Keywords are compared in lower case without outer spaces; ties go to the smaller keyword.
    Beginnings have up to ``longest`` characters.  Searches without type or keyword don't count.
    Each task keeps only its own best ``k`` of a beginning before the shuffle, so that short
    beginnings, which most keywords share, stay small.
    """
    keyword = F.trim(F.lower("keyword"))
    users = (log.where(F.col("searchtype").isNotNull() & (F.length(keyword) > 0))
             .groupBy("searchtype", keyword.alias("suggestion"))
             .agg(F.count_distinct("userid").alias("users")))
    lengths = F.sequence(F.lit(1), F.least(F.length("suggestion"), F.lit(longest)))
    typed = users.select("*", F.explode(lengths).alias("length")).select(
        "searchtype", F.substring("suggestion", F.lit(1), F.col("length")).alias("typed"),
        "suggestion", "users")
    best = Window.partitionBy("searchtype", "typed").orderBy(F.desc("users"), "suggestion")
    return (typed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("searchtype", "typed", "rank", "suggestion", "users"))
