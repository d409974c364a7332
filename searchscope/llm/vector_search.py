"""Nearest neighbours by multi-probe hashing with p-stable projections.

Each table projects a vector on a few random Gaussian directions and cuts every projection into
cells of fixed width; the cells together name a bucket.  A query looks into its own bucket and
into the neighbouring ones, in the order of the probability that a near vector lies there, until
they hold enough of it.  Candidates of all tables are merged and ranked by exact distance on the
original vectors.

The distance of a near vector, in which probabilities are measured, is taken from a bounded
sample.  Queries whose neighbours lie farther off, or that found too few, search again with wider
cells, planned for them; those that this doesn't settle are compared with all rows.

Vectors that are null or zero or hold a null or non-finite component take no part, nor do vectors
of another length than the sample's.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchscope.llm.tables import in_share, saved

SAMPLE = 4000
TABLES = 4
#: Chance that at least one table shows a near vector to its query.
FOUND = 0.995
#: Most buckets that a query looks into in one table.
PROBES = 2000
#: Vectors of one bucket compared in one task; larger buckets are dealt out.
BUCKET_ROWS = 8192
#: Cell width in units of the near distance.
CELL = 2.4


@dataclass
class Hashing:
    """Directions and shifts of all tables, cell width and the distance of a near vector."""

    directions: np.ndarray  # table x dimension x projection
    shifts: np.ndarray      # table x projection
    width: float
    near: float


def is_usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero or null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def sample_vectors(vectors: DataFrame, column: str, n: int, rows: int) -> np.ndarray:
    """About n vectors picked by a hash of their components, as one array."""
    picked = vectors.where(in_share(F.col(column), n / max(rows, 1))).select(column)
    found = [r[0] for r in picked.limit(2 * n).collect()]
    size = max({len(v) for v in found}, key=[len(v) for v in found].count, default=0)
    return np.array([v for v in found if len(v) == size], "f8").reshape(-1, size or 1)


def plan_hashing(sample: np.ndarray, rows: int, neighbours: int, seed: int = 0,
                 queries: np.ndarray | None = None) -> Hashing:
    """Choose the tables for a number of rows: more rows are cut by more projections.

    The near distance is that of the given queries, or else of the sample's own vectors."""
    few = sample[:500] if queries is None or not len(queries) else queries[:500]
    gaps = np.sqrt(np.maximum(0, (few ** 2).sum(1)[:, None] + (sample ** 2).sum(1)
                              - 2 * few @ sample.T))
    gaps.sort(axis=1)
    # The distance within which the sample's vectors have as large a share of all others.
    rank = min(len(sample) - 1, max(1, ceil(len(sample) * neighbours / max(rows, 1))))
    near = float(np.quantile(gaps[:, rank], 0.9)) if len(sample) else 1.0
    near = near or float(gaps.max()) or 1.0
    pick, size = np.random.default_rng(seed), max(3, round(log2(max(rows, 2)) / 3))
    width = CELL * near
    return Hashing(pick.standard_normal((TABLES, sample.shape[1], size)),
                   pick.random((TABLES, size)) * width, width, near)


def _normal_share(z: np.ndarray) -> np.ndarray:
    """Share of the normal distribution below z (within 0.0002)."""
    return 1 / (1 + np.exp(-1.5976 * z - 0.07056 * z ** 3))


def likely_cells(place: np.ndarray, hashing: Hashing) -> list[np.ndarray]:
    """For each query (row of projections in cell units) the buckets to look into, the most
    likely first, until a near vector is in one of them with the chance a table needs."""
    base = np.floor(place)
    inside = (place - base) * hashing.width
    steps = np.arange(-2, 3)
    chance, cells = np.ones((len(place), 1)), np.zeros((len(place), 1, 0), "i8")
    for k in range(place.shape[1]):  # extend the best partial buckets by one projection
        low = (steps * hashing.width - inside[:, k, None]) / hashing.near
        share = _normal_share(low + hashing.width / hashing.near) - _normal_share(low)
        joint = (chance[:, :, None] * share[:, None, :]).reshape(len(place), -1)
        best = np.argsort(-joint, axis=1, kind="stable")[:, :PROBES]
        chance = np.take_along_axis(joint, best, 1)
        cells = np.concatenate([np.take_along_axis(cells, best[:, :, None] // 5, 1),
                                steps[best % 5][:, :, None]], axis=2)
    needed = 1 - (1 - FOUND) ** (1 / TABLES)
    enough = (np.cumsum(chance, axis=1) < needed).sum(axis=1) + 1
    return [(base[i].astype("i8") + cells[i, :n]) for i, n in enumerate(enough)]


def _bucket_column(hashing: dict, probe: bool):
    """Pandas UDF: the buckets of a vector, one per table, or all those a query looks into."""
    @F.pandas_udf("array<struct<table: int, bucket: string>>")
    def buckets(vectors: pd.Series) -> pd.Series:
        own = Hashing(**hashing.value)
        if not len(vectors):
            return pd.Series([], dtype="object")
        points, found = np.stack(vectors.to_numpy()).astype("f8"), [[] for _ in vectors]
        for table, (directions, shift) in enumerate(zip(own.directions, own.shifts)):
            place = (points @ directions + shift) / own.width
            cells = likely_cells(place, own) if probe else np.floor(place).astype("i8")[:, None]
            for row, some in zip(found, cells):
                row.extend({"table": table, "bucket": ",".join(map(str, c))}
                           for c in some.tolist())
        return pd.Series(found)

    return buckets


def nearest_in(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: np.ndarray,
               neighbours: int) -> list[tuple[int, int, float]]:
    """(query row, id, distance) of the nearest vectors of one block, other than its own."""
    found = []
    norms = (vectors ** 2).sum(axis=1)
    for i, query in enumerate(queries):
        rough = norms - 2 * (vectors @ query)  # orders by distance, up to rounding
        rough[ids == own[i]] = np.inf
        if len(rough) > neighbours:
            edge = np.partition(rough, neighbours - 1)[neighbours - 1]
            near = np.flatnonzero(rough <= edge + 1e-9 * max(1.0, abs(edge) if np.isfinite(edge)
                                                             else 1.0))
        else:
            near = np.arange(len(rough))
        near = near[np.isfinite(rough[near])]
        exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        for j in np.lexsort((ids[near], exact))[:neighbours]:
            found.append((i, int(ids[near[j]]), float(exact[j])))
    return found


def compare_groups(asked: DataFrame, held: DataFrame, at: list[str], neighbours: int
                   ) -> DataFrame:
    """(query_id, vec_id, score) of the nearest vectors in each group of the columns ``at``, from
    queries (query_id, query) and rows (id, vector)."""
    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            own = asked["query_id"].to_numpy()
            found = [(own[i], j, d) for i, j, d in nearest_in(
                np.stack(asked["query"]).astype("f8"), held["id"].to_numpy(),
                np.stack(held["vector"]).astype("f8"), own, neighbours)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return (asked.groupBy(at).cogroup(held.groupBy(at))
            .applyInPandas(compare, "query_id long, vec_id long, score double"))


def search_buckets(queries: DataFrame, rows: DataFrame, plan: Hashing, neighbours: int
                   ) -> DataFrame:
    """Neighbours of queries (query_id, query) in the buckets that likely hold a near vector."""
    hashing = rows.sparkSession.sparkContext.broadcast(plan.__dict__)
    index = rows.select("id", "vector", F.explode(_bucket_column(hashing, False)("vector"))
                        .alias("at")).select("id", "vector", "at.*")
    probes = queries.select("query_id", "query", F.explode(_bucket_column(hashing, True)("query"))
                            .alias("at")).select("query_id", "query", "at.*")
    # A large bucket is dealt out over several blocks, and its queries visit them all.
    blocks = index.groupBy("table", "bucket").agg(
        F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("blocks"))
    index = index.join(blocks, ["table", "bucket"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks")
    probes = probes.join(blocks, ["table", "bucket"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    return compare_groups(probes, index, ["table", "bucket", "block"], neighbours)


def search_all(queries: DataFrame, rows: DataFrame, n_queries: int, n_rows: int, neighbours: int
               ) -> DataFrame:
    """Neighbours of queries (query_id, query) among all rows: each part of the queries meets
    each block of the rows."""
    parts, blocks = ceil(n_queries / BUCKET_ROWS), ceil(n_rows / BUCKET_ROWS)
    asked = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")
                               ).withColumn("block", F.explode(F.sequence(F.lit(0),
                                                                          F.lit(blocks - 1))))
    held = rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
                       .alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
                       .alias("part"))
    return compare_groups(asked, held, ["part", "block"], neighbours)


def best_of(found: DataFrame, neighbours: int) -> DataFrame:
    """The nearest of all vectors found for each query, with their rank."""
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return merged.withColumn("rank", place).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def unsettled(queries: DataFrame, found: DataFrame, near: float, neighbours: int) -> DataFrame:
    """The queries with too few neighbours or with some beyond the distance searched for."""
    settled = found.where((F.col("rank") == neighbours) & (F.col("score") <= near))
    return saved(queries.join(settled, "query_id", "left_anti"), "unsettled-queries")


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 10, key: str = "vec_id",
            column: str = "embedding", seed: int = 0) -> DataFrame:
    """The nearest other vectors found for each query: query_id, rank (from 1), vec_id, score
    (Euclidean distance); ties go to the smaller id.

    Queries are the rows of the table that meet a condition.  Each gets the full number of
    neighbours if the table has as many other vectors.  An empty table or no usable query gives
    an empty result.  Rows that repeat an id count once; a null id takes no part.
    """
    usable = vectors.where(F.col(key).isNotNull() & is_usable(F.col(column))).select(
        F.col(key).alias("id"), F.col(column).alias("vector"), is_query.alias("asks"))
    rows = usable.count()
    sample = sample_vectors(usable, "vector", SAMPLE, rows)
    usable = usable.where(F.size("vector") == sample.shape[1])
    queries = usable.where("asks").select(F.col("id").alias("query_id"),
                                          F.col("vector").alias("query"))
    plan = plan_hashing(sample, rows, neighbours, seed)
    found = saved(best_of(search_buckets(queries, usable, plan, neighbours), neighbours),
                  "neighbours")
    far = unsettled(queries, found, plan.near, neighbours)
    if not (n_far := far.count()):
        return found
    wider = plan_hashing(sample, rows, neighbours, seed + 1,
                         sample_vectors(far, "query", 500, n_far))
    if wider.near > plan.near:
        more = search_buckets(far, usable, wider, neighbours)
        found = saved(best_of(found.drop("rank").unionByName(more), neighbours), "neighbours")
        far = unsettled(far, found, wider.near, neighbours)
        n_far = far.count()
    if n_far:
        more = search_all(far, usable, n_far, rows, neighbours)
        found = best_of(found.drop("rank").unionByName(more), neighbours)
    return found
