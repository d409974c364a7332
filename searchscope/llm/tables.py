"""Intermediate tables and linked groups, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchscope.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the session's shared checkpoint folder and read it back.

    Later steps then survive lost executors without repeating the work before them."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_share(value: Column, share: Column | float) -> Column:
    """Whether a value belongs to a share, 0 to 1, of all values, the same one on every run.

    Any share above zero is kept, however small."""
    place = F.shiftrightunsigned(F.xxhash64(value), 11).cast("double") / float(1 << 53)
    return place < share


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected groups of a link table (a long, b long): one row (node, group) per linked
    node, where group is the smallest node reachable.

    Alternates two moves until nothing changes: each node passes its least neighbour first to
    its larger neighbours, then to its smaller ones (large-star and small-star).  Least
    neighbours are grouped minima joined back, so no task holds a node's whole list.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))

    def state(pairs: DataFrame) -> tuple:
        row = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return tuple(row)

    # Each link once, pointing from the larger node to the smaller.
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "links")
    before = state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(least(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = least(large)
        small = (large.join(low, "a").where("b != low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).distinct())
        links = saved(small, "links")
        after = state(links)
        if after == before:
            break
        before = after
    # Every node now points straight at the least node of its group.
    groups = links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return groups.union(groups.select(F.col("group").alias("node"), "group").distinct())


def smallest_ids(classes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component_id): the smallest first_id in each node's linked group.

    Takes classes (node long, first_id) and the links between their nodes."""
    groups = classes.join(linked_groups(links), "node", "left").withColumn(
        "group", F.coalesce("group", "node"))
    smallest = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return saved(groups.join(smallest, "group").select("node", "component_id"), "components")
