"""Near-duplicate vectors by cosine, found through balanced binary codes.

Iterative quantisation learns a rotation of the principal axes under which the signs of the
components keep as much of a vector as they can.  The signs are its code.  A multi-index over
the codes has one table for each of several groups of bits; vectors meet in a table if their
bits there differ in at most one place, which finds every pair of codes within
``2 * TABLES - 1`` bits.  The cosine of the original vectors then decides.

Equal vectors are handled as one with a count, so copies are never paired with each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from searchscope.llm.tables import saved, smallest_ids
from searchscope.llm.vector_search import is_usable, sample_vectors

SAMPLE = 10_000
TABLES = 7
ROUNDS = 50


def learn_rotation(sample: np.ndarray, bits: int = 64, seed: int = 0
                   ) -> tuple[np.ndarray, np.ndarray]:
    """(centre, projection) whose signs code a unit vector, at most one bit a dimension."""
    if not len(sample):
        return np.zeros(sample.shape[1]), np.eye(sample.shape[1])
    centre = sample.mean(axis=0)
    axes = np.linalg.svd(sample - centre, full_matrices=False)[2][:bits].T
    points = (sample - centre) @ axes
    size = axes.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
    for _ in range(ROUNDS):  # the rotation that brings the points nearest to their own signs
        left, _, right = np.linalg.svd(np.where(points @ rotation >= 0, 1.0, -1.0).T @ points)
        rotation = (left @ right).T
    return centre, axes @ rotation


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one in double precision, safe for very large or small ones."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def code_column(vector: Column, centre: np.ndarray, projection: np.ndarray) -> Column:
    """The binary code (long) of a vector column."""
    @F.pandas_udf("long")
    def codes(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype="int64")
        signs = (unit(np.stack(vectors.to_numpy()).astype("f8")) - centre) @ projection >= 0
        signs = np.pad(signs, ((0, 0), (0, 64 - signs.shape[1])))
        return pd.Series(np.packbits(signs, axis=1, bitorder="little").view("<i8")[:, 0])

    return codes(vector)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_codes(codes: DataFrame, tables: int = TABLES) -> DataFrame:
    """Pairs (a, b), a < b, of nodes whose codes are within ``2 * tables - 1`` bits.

    Takes rows (node, code).  A pair comes up once, in the first table where it meets."""
    edges = [64 * i // tables for i in range(tables + 1)]
    groups = [range(a, b) for a, b in zip(edges, edges[1:])]
    masks = [_signed(sum(1 << i for i in g)) for g in groups]
    held = codes.select("node", "code", F.posexplode(F.array(*[
        F.col("code").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "bits"))
    flips = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in g])
                      for g in groups])
    asked = held.select("node", "code", "table", F.explode(F.transform(
        F.get(flips, F.col("table")), lambda flip: F.col("bits").bitwiseXOR(flip))).alias("bits"))
    a, b = asked.alias("a"), held.alias("b")
    apart = F.col("a.code").bitwiseXOR(F.col("b.code"))
    first = F.lit(True)
    for table, mask in enumerate(masks[:-1]):
        first &= (F.col("a.table") <= table) | (F.bit_count(apart.bitwiseAND(F.lit(mask))) > 1)
    return a.join(b, (F.col("a.table") == F.col("b.table")) & (F.col("a.bits") == F.col("b.bits"))
                  & (F.col("a.node") < F.col("b.node"))
                  & (F.bit_count(apart) < 2 * tables) & first
                  ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


@F.pandas_udf(DoubleType())
def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosine of two vector columns in double precision."""
    if not len(a):
        return pd.Series([], dtype="float64")
    return pd.Series(np.einsum("ij,ij->i", unit(np.stack(a.to_numpy()).astype("f8")),
                               unit(np.stack(b.to_numpy()).astype("f8"))))


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.95, key: str = "vec_id",
                    column: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors at least that similar), component_id
    (smallest vec_id that links reach) and kept (whether that is its own).

    Vectors that are null or zero, hold a null or non-finite component or have another length
    than most link with nothing.  A row without a vec_id links with nothing either and has a
    null component_id.  Rows that repeat a vec_id are vectors of their own.
    """
    rows = vectors.select(F.col(key).alias("vec_id"), F.when(
        is_usable(F.col(column)) & F.col(key).isNotNull(), F.col(column)).alias("vector"))
    usable = rows.where("vector is not null")
    sample = sample_vectors(usable, "vector", SAMPLE, usable.count())
    usable = usable.where(F.size("vector") == sample.shape[1])
    centre, projection = learn_rotation(unit(sample) if len(sample) else sample)
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("first_id"),
                                            F.count("*").alias("copies"))
    nodes = saved(distinct.withColumns({
        "node": F.xxhash64("vector"), "code": code_column(F.col("vector"), centre, projection)}),
        "vector-codes")
    held = nodes.select("node", "vector", "copies")
    links = saved(
        near_codes(nodes.select("node", "code"))
        .join(held.select(F.col("node").alias("a"), F.col("vector").alias("va"),
                          F.col("copies").alias("copies_a")), "a")
        .join(held.select(F.col("node").alias("b"), F.col("vector").alias("vb"),
                          F.col("copies").alias("copies_b")), "b")
        .where(cosine("va", "vb") >= least_cosine).select("a", "b", "copies_a", "copies_b"),
        "vector-links")
    linked = (links.select(F.col("a").alias("node"), F.col("copies_b").alias("n"))
              .union(links.select("b", "copies_a")).groupBy("node").agg(F.sum("n").alias("n")))
    components = smallest_ids(nodes.select("node", "first_id"), links.select("a", "b"))
    classes = (held.join(linked, "node", "left").join(components, "node").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
