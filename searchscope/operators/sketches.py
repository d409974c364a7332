"""Approximate aggregates for very large logs.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), which
merges register arrays instead of shuffling user ids.  Heavy hitters use a
mergeable Misra-Gries summary: every task keeps at most ``k`` counters for
its rows, the summaries are summed per keyword, and one final reduction
keeps the ``k`` largest.  Each estimate undercounts by at most
``N / (k + 1)``, so with ``k >= 1 / error`` a keyword at or above
``support * N`` is always reported and one below ``(support - error) * N``
never is.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchscope.functions import time as T
from searchscope.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

def approx_users_per_keyword(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact searches and approximate distinct searchers per keyword."""
    return (log.where(F.col("keyword").isNotNull()).groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.approx_count_distinct("userid", rsd).alias("approx_users")))


def approx_daily_users(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact searches and approximate distinct users per calendar day."""
    return (log.where(F.col("createdat").isNotNull())
            .groupBy(T.activity_date(F.col("createdat")).alias("day"))
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.approx_count_distinct("userid", rsd).alias("approx_users")))


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, keep positives."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarise(k: int):
    def run(batches):
        acc = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            vc = pdf["keyword"].value_counts(dropna=True)
            total += int(vc.sum())
            acc = acc.add(vc, fill_value=0).astype("int64")
            if len(acc) > 4 * k:
                acc = _reduce(acc, k)
        acc = _reduce(acc, k)
        out = pd.DataFrame({"keyword": acc.index.astype(object), "c": acc.values.astype("int64")})
        # The partition's row count travels as the one row with a null keyword.
        yield pd.concat([out, pd.DataFrame({"keyword": [None], "c": [total]})],
                        ignore_index=True)
    return run


def heavy_hitters(log: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keywords with at least ``support`` of all non-null keyword rows, in one pass.

    Returns ``keyword, approx_searches`` where the estimate is within
    ``error * N`` of the true count (it never overcounts).
    """
    k = math.ceil(1 / error)
    summaries = (log.select("keyword").where(F.col("keyword").isNotNull())
                 .mapInPandas(_summarise(k), "keyword string, c long"))
    merged = summaries.groupBy("keyword").agg(F.sum("c").alias("c"))
    # The merged summary holds at most k counters per task, so one ordered
    # window over it is small.
    whole = Window.partitionBy(F.lit(0))
    ordered = Window.partitionBy(F.lit(0)).orderBy(F.col("keyword").isNull(),
                                                   F.col("c").desc(), F.col("keyword"))
    ranked = merged.withColumn("_r", F.row_number().over(ordered))
    stats = ranked.withColumns({
        "_n": F.sum(F.when(F.col("keyword").isNull(), F.col("c"))).over(whole),
        "_cut": F.coalesce(F.max(F.when(F.col("keyword").isNotNull() & (F.col("_r") == k + 1),
                                        F.col("c"))).over(whole), F.lit(0)),
    })
    est = F.col("c") - F.col("_cut")
    return (stats.where(F.col("keyword").isNotNull() & (est > 0)
                        & (est >= F.lit(support - error) * F.col("_n")))
            .select("keyword", est.cast("long").alias("approx_searches")))
