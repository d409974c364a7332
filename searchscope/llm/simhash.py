"""Near-duplicate documents by 64-bit SimHash fingerprints.

Words are cut at ASCII white space after lower-casing A-Z.  Each shingle of consecutive words
(a shorter text is one shingle) is hashed with XXH64, seed 42, and a fingerprint bit is 1 if
it is set in more than half of the hashes.  A text without words, null included, has
fingerprint 0.  Documents link if their fingerprints differ in at most ``max_bits`` bits.

Linking works on distinct fingerprints, however many copies share one.  The Hamming distances
from each fingerprint to a set of reference fingerprints are computed once.  Two fingerprints
within ``max_bits`` of each other can't differ by more than that in any of these distances, so
most pairs are discarded by their largest difference; the rest is verified bit by bit.  Pairs
are formed only among fingerprints that agree on two of ``max_bits + 2`` blocks of bits, which
all linked pairs do.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchscope.llm.tables import saved, smallest_ids

SEED = 42
#: Shingles hashed at once, which bounds the memory that a very long text takes.
BLOCK = 1 << 16
#: Reference fingerprints of the distance table.
PIVOTS = 12


def fingerprint_of(text: str | None, words_per_shingle: int) -> int:
    """Fingerprint of one text as a signed 64-bit integer."""
    # On bytes, lower() and split() know ASCII only, as the rule asks.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    ones, total = np.zeros(64, "i8"), 0
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    while (block := np.fromiter(islice(hashes, BLOCK), "<u8")).size:
        ones += np.unpackbits(block.view("u1").reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype="i8")
        total += block.size
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """Fingerprint column (long) of a text column."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words_per_shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _references() -> list[int]:
    """Fixed, evenly spread reference fingerprints."""
    return [int(np.uint64(xxhash.xxh64_intdigest(b"reference", i)).astype("i8"))
            for i in range(PIVOTS)]


def _block_masks(blocks: int) -> list[int]:
    """Masks of every two of the blocks that a fingerprint is cut into."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype("i8")) for a, b in combinations(parts, 2)]


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints (column ``fingerprint``) within ``max_bits``."""
    table = prints.select("fingerprint", F.array(*[
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("tinyint")
        for p in _references()]).alias("distances"))
    keyed = table.select("*", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _block_masks(max_bits + 2)
    ])).alias("block", "bits"))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = [F.abs(F.col("a.distances")[i] - F.col("b.distances")[i]) <= max_bits
            for i in range(PIVOTS)]
    condition = ((F.col("a.block") == F.col("b.block")) & (F.col("a.bits") == F.col("b.bits"))
                 & (F.col("a.fingerprint") < F.col("b.fingerprint")))
    for close in near:
        condition &= close
    condition &= F.bit_count(F.col("a.fingerprint").bitwiseXOR(
        F.col("b.fingerprint"))) <= max_bits
    return a.join(b, condition).select(F.col("a.fingerprint").alias("a"),
                                       F.col("b.fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, text_hash, fingerprint and component_id, the smallest
    doc_id that links reach from it.

    ``text_hash`` tells rows apart that share a doc_id.  Rows without a doc_id take part and
    get their group's component_id, null if no row of the group has a doc_id.  An empty table
    gives an empty result; columns other than doc_id and text are not used.
    """
    prints = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                               fingerprint(F.col("text"), words_per_shingle)
                               .alias("fingerprint")), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = smallest_ids(classes.withColumnRenamed("fingerprint", "node"),
                              link_fingerprints(classes, max_bits)
                              ).withColumnRenamed("node", "fingerprint")
    return prints.join(components, "fingerprint").select("doc_id", "text_hash", "fingerprint",
                                                         "component_id")


def keep_one_each(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest doc_id.

    Rows that repeat a doc_id and its text count as copies of one row.  Rows without a doc_id
    stay only if no row of their group has one; exact copies among them count once.
    """
    near = near_duplicates(docs, words_per_shingle, max_bits)
    dropped = near.where("component_id is not null and doc_id is distinct from component_id"
                         ).select(F.coalesce("doc_id", F.lit(-1)).alias("_id"),
                                  F.col("text_hash").alias("_text")).distinct()
    rows = docs.select("*", F.coalesce("doc_id", F.lit(-1)).alias("_id"),
                       F.xxhash64("text").alias("_text")).dropDuplicates(["_id", "_text"])
    return rows.join(dropped, ["_id", "_text"], "left_anti").select(docs.columns)
