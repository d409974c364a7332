"""Titles that a user hasn't searched yet, learned from what all users searched.

Searches are implicit preferences: the more often a user searched a title, the surer the
preference.  Alternating least squares learns a short vector per user and per title, at a cost that
grows with the number of (user, title) pairs, also for users with very many titles.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchscope.functions.text import is_blank
from searchscope.session import work_dir

TITLE = ["searchType", "id"]
NUMBERING_PARTS = 1024


def numbered(keys: DataFrame, name: str) -> DataFrame:
    """Number distinct rows from 0 without gaps and without putting all in one order."""
    parts = keys.withColumn("_part", F.pmod(F.xxhash64(*keys.columns), F.lit(NUMBERING_PARTS)))
    order = Window.partitionBy("_part").orderBy(*keys.columns)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))  # a row per part
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (parts.withColumn("_row", F.row_number().over(order) - 1)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_row") + F.col("_before")).cast("int"))
            .drop("_part", "_row", "_before"))


def preferences(documents: DataFrame) -> DataFrame:
    """How often each user searched each title; rows without a user, type or item are left out."""
    return (documents.where(~is_blank(F.col("userId")) & ~is_blank(F.col("searchType"))
                            & F.col("id").isNotNull())
            .groupBy("userId", *TITLE)
            .agg(F.count(F.lit(1)).cast("float").alias("n"), F.max("title").alias("title")))


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _best(model: ALSModel, pairs: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best new titles.

    The model ranks searched titles too, so a user is asked for as many more as they have
    searched; users are taken together by that number's power of two."""
    sizes = pairs.groupBy("user").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "class", F.length(F.bin("n")))
    best = None
    for row in sizes.select("class").distinct().orderBy("class").collect():  # a few classes
        users = sizes.where(F.col("class") == row["class"]).select("user")
        found = model.recommendForUserSubset(users, k + (1 << row["class"]))
        best = found if best is None else best.unionByName(found)
    found = (best.select("user", F.explode("recommendations").alias("r"))
             .select("user", F.col("r.item").alias("item"), F.col("r.rating").alias("score"))
             .join(pairs.select("user", "item"), ["user", "item"], "left_anti"))
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def recommend_titles(documents: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """(userId, rank, searchType, id, title, score): up to ``k`` new titles per user, best first."""
    schema = "userId string, rank int, searchType string, id long, title string, score float"
    known = _saved(preferences(documents), "preferences")
    if known.isEmpty():
        return documents.sparkSession.createDataFrame([], schema)
    users = _saved(numbered(known.select("userId").distinct(), "user"), "users")
    titles = _saved(numbered(known.select(*TITLE).distinct(), "item"), "titles")
    pairs = _saved(known.join(users, "userId").join(titles, TITLE).select("user", "item", "n"),
                   "pairs")
    model = ALS(userCol="user", itemCol="item", ratingCol="n", implicitPrefs=True, rank=8,
                alpha=1.0, regParam=1.0, maxIter=8, seed=seed).fit(pairs)
    names = known.groupBy(*TITLE).agg(F.max("title").alias("title")).join(titles, TITLE)
    return (_best(model, pairs, k).join(users, "user").join(names, "item")
            .select("userId", "rank", *TITLE, "title", "score"))


def hit_rate(recommended: DataFrame, held_out: DataFrame) -> float:
    """The share of held-out (userId, searchType, id) rows among the recommended titles."""
    key: list[str | Column] = ["userId", *TITLE]
    hits = held_out.join(recommended.select(*key), key, "left_semi").count()
    return hits / max(held_out.count(), 1)
