"""Keywords searched by the same user on the same day.

For a 0/1 matrix X with one row per user-day and one column per keyword,
the co-search counts are the off-diagonal entries of XᵀX.  A keyword's number
names its column block and its place there.  Each user is counted in the way
that makes fewer rows:

* most users search a few keywords a day: their pairs are listed and summed
  per pair in a partially aggregated shuffle;
* the searches of very active users go to every pair of column blocks, where a
  task counts them in a matrix of bounded size, from the days of each keyword
  as a bitmask.

The listed counts join their block pair's matrix, so the many pairs of a very
active user are counted in place and not shuffled.  Only if the very active
users are too many for one matrix are they dealt into chunks, whose counts are
summed afterwards.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchscope.functions import time as T
from searchscope.operators.dimensions import bounded_broadcast
from searchscope.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# A keyword's number is its block times this, plus its place in the block.
BLOCK = 1 << 32
COUNTS_SCHEMA = "a long, b long, user_days long, users long"

# Upper bound on the (user, keyword, keyword) combinations a task expands at
# once; larger groups are processed in batches of users.
PAIRS_PER_BATCH = 4_000_000


def _day_masks(ucode, kcode, dcode, words):
    """One row per (user, keyword) with its days as a bitmask of ``words`` 64-bit words."""
    key = ucode * (kcode.max() + 1) + kcode
    order = np.argsort(key, kind="stable")
    key, ucode, kcode, dcode = key[order], ucode[order], kcode[order], dcode[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    masks = np.zeros((len(starts), words), dtype=np.uint64)
    bits = np.left_shift(np.uint64(1), (dcode % 64).astype(np.uint64))
    for w in range(words):
        part = np.where(dcode // 64 == w, bits, np.uint64(0))
        masks[:, w] = np.bitwise_or.reduceat(part, starts)
    return ucode[starts], kcode[starts], masks


def _block_products(facts: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
    """Co-search counts between two keyword blocks: of the users in ``facts``, and as listed.

    Each (user, keyword) carries the set of its days as a bitmask.  For a
    user's keyword a in block I and b in block J, the popcount of
    ``mask_a & mask_b`` is the number of that user's days holding both: it
    adds to ``user_days``, and a non-zero count adds one to ``users``.
    Users are expanded in batches so memory stays bounded.
    """
    bi, bj = (int((facts if len(facts) else listed)[side].iloc[0]) for side in ("bi", "bj"))
    number = facts["keyword"].to_numpy(dtype=np.int64)
    left, right = (number // BLOCK == side for side in (bi, bj))
    place = number % BLOCK
    la, lb = (listed[side].to_numpy(dtype=np.int64) % BLOCK for side in "ab")
    n_l = int(max(place[left].max(initial=-1), la.max(initial=-1))) + 1
    n_r = int(max(place[right].max(initial=-1), lb.max(initial=-1))) + 1
    day_acc = np.zeros(n_l * n_r, dtype=np.int64)
    user_acc = np.zeros(n_l * n_r, dtype=np.int64)
    day_acc[la * n_r + lb] = listed["user_days"]
    user_acc[la * n_r + lb] = listed["users"]
    if left.any() and right.any():
        ucode = pd.factorize(facts["userid"])[0].astype(np.int64)
        dcode = pd.factorize(facts["day"])[0].astype(np.int64)
        words = int(dcode.max()) // 64 + 1
        (lu, lc, lm), (ru, rc, rm) = (_day_masks(ucode[s], place[s], dcode[s], words)
                                      for s in (left, right))
        # Entries are grouped by user on both sides; pair each left entry with
        # the right entries of the same user.
        users = np.arange(int(ucode.max()) + 1)
        r_start = np.searchsorted(ru, users)
        reps = (np.searchsorted(ru, users, side="right") - r_start)[lu]
        ends = np.cumsum(reps)
        cuts = np.searchsorted(ends, np.arange(PAIRS_PER_BATCH, int(ends[-1]), PAIRS_PER_BATCH),
                               side="right")
        bounds = np.unique(np.r_[0, cuts, len(lu)])
        for s0, s1 in zip(bounds[:-1], bounds[1:]):
            rep = reps[s0:s1]
            li = np.repeat(np.arange(s0, s1), rep)
            first = np.repeat(np.cumsum(rep) - rep, rep)
            ri = r_start[lu[li]] + (np.arange(li.size) - first)
            both = np.bitwise_count(lm[li] & rm[ri]).sum(axis=1).astype(np.int64)
            hit = both > 0
            cell = lc[li[hit]] * n_r + rc[ri[hit]]
            day_acc += np.bincount(cell, weights=both[hit], minlength=n_l * n_r).astype(np.int64)
            user_acc += np.bincount(cell, minlength=n_l * n_r)
    cells = np.flatnonzero(day_acc)
    a, b = bi * BLOCK + cells // n_r, bj * BLOCK + cells % n_r
    keep = a < b  # within one block both orientations of a pair occur
    cells = cells[keep]
    return pd.DataFrame({"a": a[keep], "b": b[keep], "user_days": day_acc[cells],
                         "users": user_acc[cells]})


def _listed_pairs(facts: DataFrame) -> DataFrame:
    """Counts per pair of keyword numbers, smaller first, by listing each user-day's pairs."""
    days = facts.groupBy("userid", "day").agg(F.sort_array(F.collect_list("keyword")).alias("k"))
    firsts = days.select("userid", "k", F.posexplode("k").alias("at", "a"))
    pairs = firsts.select("userid", "a", F.explode(F.slice("k", F.col("at") + 2, F.size("k")))
                          .alias("b"))
    return (pairs.groupBy("userid", "a", "b").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("a", "b").agg(F.sum("n").alias("user_days"),
                                   F.count(F.lit(1)).alias("users")))


def co_searched_keywords(log: DataFrame, block_size: int = 2048,
                         rows_per_group: int = 500_000, min_groups: int | None = None
                         ) -> DataFrame:
    """Pairs of keywords searched by one user on one day, with user-day and user counts.

    ``block_size`` bounds the per-task accumulators (``block_size²`` cells);
    very active users are dealt into chunks so that a (chunk, block pair) group holds about
    ``rows_per_group`` (user, day, keyword) facts, and there are at least
    ``min_groups`` groups (default: twice the default parallelism).
    """
    usable = log.where(F.col("userid").isNotNull() & F.col("keyword").isNotNull()
                       & F.col("createdat").isNotNull())
    if min_groups is None:
        min_groups = 2 * log.sparkSession.sparkContext.defaultParallelism
    distinct = usable.select(F.approx_count_distinct("keyword")).first()[0]
    nb = max(math.ceil(distinct * 1.1 / block_size), math.ceil(math.sqrt(2 * min_groups)))
    block = F.pmod(F.xxhash64("name"), F.lit(nb))
    place = F.row_number().over(Window.partitionBy(block).orderBy("name")) - 1
    names = bounded_broadcast(usable.select(F.col("keyword").alias("name")).distinct()
                              .select("name", (block * BLOCK + place).alias("number")))
    facts = (usable.select("userid", F.unix_date(T.activity_date(F.col("createdat"))).alias("day"),
                           F.col("keyword").alias("name")).distinct()
             .join(names, "name").select("userid", "day", F.col("number").alias("keyword")))
    # Listing makes k(k-1)/2 rows of a day with k keywords, the blocks nb rows of each keyword.
    k = F.col("count")
    active = (facts.groupBy("userid", "day").count().groupBy("userid")
              .agg(F.sum(k).alias("facts"), F.sum(k * (k - 1) / 2).alias("pairs"))
              .where(F.col("pairs") > nb * F.col("facts")))
    size = active.agg(F.count(F.lit(1)).alias("users"), F.sum("facts").alias("facts")).first()
    nc = max(1, min(size["users"], math.ceil(2 * (size["facts"] or 0) / (nb * rows_per_group))))
    own = F.floor(F.col("keyword") / BLOCK)
    # A fact of block b takes part in the block pairs (min(b, j), max(b, j)).
    spread = (facts.join(active, "userid", "left_semi")
              .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))))
              .select("userid", "day", "keyword", F.least(own, "j").alias("bi"),
                      F.greatest(own, "j").alias("bj"),
                      F.pmod(F.xxhash64("userid"), F.lit(nc)).alias("chunk")))
    listed = (_listed_pairs(facts.join(active, "userid", "left_anti"))
              .withColumns({"bi": F.floor(F.col("a") / BLOCK), "bj": F.floor(F.col("b") / BLOCK),
                            "chunk": F.lit(0).cast("long")}))
    keys = ["bi", "bj", "chunk"]
    tasks = min(nc * nb * (nb + 1) // 2, 4 * min_groups)
    grouped = [rows.repartition(tasks, *keys).groupBy(*keys) for rows in (spread, listed)]
    counts = grouped[0].cogroup(grouped[1]).applyInPandas(_block_products, COUNTS_SCHEMA)
    if nc > 1:
        counts = counts.groupBy("a", "b").agg(F.sum("user_days").alias("user_days"),
                                              F.sum("users").alias("users"))
    first, second = (names.select(F.col("number").alias(side), F.col("name").alias(f"name_{side}"))
                     for side in "ab")
    return (counts.join(first, "a").join(second, "b")
            .select(F.least("name_a", "name_b").alias("keyword_a"),
                    F.greatest("name_a", "name_b").alias("keyword_b"), "user_days", "users"))
