"""Mix the documents of several sources to target weights by systematic sampling.

Every document of a source has the same number of expected copies: the source's target words
over its words.  Within the source these expectations are summed up along the documents,
ordered by size, one random offset is added, and a document is taken once for every whole
number that its stretch of the sum crosses.  A source's share is thus met to within about one
document, and every size is represented.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchscope.llm.tables import saved


def word_count(text: str) -> Column:
    """Number of words of a text column, cut at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)
                      ).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], max_copies: float) -> list[float]:
    """Targets that share the sum of all sizes by weight, none above max_copies times its
    size; what a capped source can't take goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > max_copies * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_copies * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def plan_mix(rows: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: float = 3,
             seed: int = 0) -> DataFrame:
    """Add source_size and target (words of the source and of its share in the mix) and copies
    (how often the mix takes the row) to rows that have a source and a size in words.

    Sources take the weights in turn, in code-point order, null last.  The same rows and seed
    give the same mix; repeated rows are documents of their own.  A source without words has
    target 0 and gives no copies; an empty table gives an empty result.  Columns of the
    result's names are replaced.  Weights belong to sources, so the sources, never the
    documents, are listed on the driver.
    """
    spark = rows.sparkSession
    rows = rows.drop("source_size", "target", "copies")
    # Rows lie in order within and across partitions; _place holds the partition and the rank.
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(*rows.columns)]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = saved(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()), "mix")
    runs = placed.groupBy("source", F.shiftright("_place", 33).alias("part")).agg(
        F.count("*").alias("n"), F.min("_place").alias("first"), F.sum("size").alias("words")
    ).collect()  # a row per partition, and one more for each further source in it
    runs.sort(key=lambda r: r["first"])
    sources = sorted({r["source"] for r in runs}, key=lambda s: (s is None, s or ""))
    sizes = dict.fromkeys(sources, 0)
    for r in runs:
        sizes[r["source"]] += r["words"]
    targets = dict(zip(sources, share_out(
        list(sizes.values()), [weights[i % len(weights)] for i in range(len(sources))],
        max_copies)))
    starts, before = [], dict.fromkeys(sources, 0)
    for r in runs:
        source, size = r["source"], sizes[r["source"]]
        offset = (xxhash.xxh32_intdigest((source or "").encode(), seed) >> 8) / 2 ** 24
        starts.append((source, r["part"], before[source] - r["first"], size, targets[source],
                       targets[source] / size if size else 0.0, offset))
        before[source] += r["n"]
    starts = F.broadcast(spark.createDataFrame(
        starts, "source string, part long, shift long, source_size long, target double,"
                " each double, offset double").alias("s"))
    placed = placed.alias("d")
    rank = F.col("d._place") + F.col("s.shift")
    crossed = [F.floor((rank + i) * F.col("s.each") + F.col("s.offset")) for i in (0, 1)]
    return placed.join(starts, F.col("d.source").eqNullSafe(F.col("s.source"))
                       & (F.shiftright("d._place", 33) == F.col("s.part"))
                       ).select(*(F.col(f"d.`{c}`") for c in rows.columns), "s.source_size",
                                "s.target", (crossed[1] - crossed[0]).alias("copies"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: float = 3,
        seed: int = 0) -> DataFrame:
    """The mixed documents: each row as many times as the mix takes it."""
    rows = docs.select(F.struct("*").alias("row"), "source", word_count("text").alias("size"))
    return (plan_mix(rows, weights, max_copies, seed).where("copies > 0")
            .select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
                    .alias("_copy")).select(docs.columns))
