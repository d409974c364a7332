"""Collocations: the phrases of each language whose words belong together most.

A phrase has two to five words, stands in one piece of text between punctuation marks and occurs
at least ``least`` times.  Its score compares its count ``a`` with what its parts would give by
chance: 1000 * a * n / (l * r), for the counts ``l`` and ``r`` of the parts before and after a cut
and ``n`` words in all.  The cut with the lowest score counts.  A phrase that always stands in the
same longer phrase is left out.

The search grows phrases best first.  No part is rarer than its phrase, so no phrase scores more
than 1000 * n over the count of its first, or of its last, word.  Phrases that begin and end with
a language's rarest words therefore come first.  Once ``top`` of them score more than any phrase
outside can, the language is settled; otherwise the search widens to all words that could still
reach the last score, or to all words while it has found too few.

Each step reads all texts and counts in Arrow tables inside the tasks.  Longer phrases grow only
from pairs of words that are frequent themselves.  Tasks know frequent words and pairs by
bitmaps of fixed size: a chance match there only counts a phrase in vain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchscope.llm.tables import saved

#: Words in the longest phrases.
LONGEST = 5
#: The first search takes the rarest words that make up this share of a language's texts.
FIRST_SHARE = 1 / 8
#: Bytes of text that a task counts at once; a longer text is taken alone.
SLICE_BYTES = 1 << 24
#: Bits of a bitmap, a power of two: 8 MB.
BITMAP_BITS = 1 << 26
CHUNK_BITS = 1 << 15
SEED = 42

SPACE, BREAK = 1, 2
KIND = np.zeros(256, "u1")
KIND[list(b" \t")] = SPACE
KIND[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype="u1")
LOWER[65:91] += 32


class Words:
    """The words of some texts of one language, in order."""

    def __init__(self, lang: str, texts: list[bytes]):
        text = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", "u1")
        kind = KIND[text]
        inside = kind == 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        start, stop = edges[::2], edges[1::2]
        self.lang = lang
        self.piece = np.cumsum(kind == BREAK, dtype="i4")[start]
        offsets = np.concatenate([[0], np.cumsum(stop - start)]).astype("i8")
        found = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets),
                                                 pa.py_buffer(LOWER[text[inside]]))
        coded = found.dictionary_encode()
        self.code = coded.indices.to_numpy()
        self.known = coded.dictionary

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per distinct word, as Spark's xxhash64(lang, word) gives it."""
        seed = xxhash.xxh64_intdigest(self.lang.encode(), SEED)
        known = self.known.cast(pa.large_binary()).to_pylist()
        return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in known), "u8", len(known))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts, size = [], 0
            own = batch["text"].filter(pc.equal(batch["lang"], lang))
            for text in own.cast(pa.binary()).to_pylist():
                texts.append(text)
                size += len(text)
                if size >= SLICE_BYTES:
                    yield Words(lang.as_py(), texts)
                    texts, size = [], 0
            if size:
                yield Words(lang.as_py(), texts)


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, phrase, f): how often each word stands in the texts of each language."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _slices(batches):
            count = np.bincount(words.code, minlength=len(words.known))
            yield pa.RecordBatch.from_arrays(
                [pa.array([words.lang] * len(count)), words.known.cast(pa.string()),
                 pa.array(count)], ["lang", "phrase", "n"])

    return (texts.mapInArrow(counted, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("f")))


def _turned(hashes: np.ndarray) -> np.ndarray:
    return (hashes << np.uint64(17)) | (hashes >> np.uint64(47))


def _pair_hash() -> Column:
    first, second = (F.xxhash64("lang", F.split_part("phrase", F.lit(" "), F.lit(i)))
                     for i in (1, 2))
    return F.shiftleft(first, 17).bitwiseOR(F.shiftrightunsigned(first, 47)).bitwiseXOR(second)


def _bitmap(rows: DataFrame, hashed: Column) -> np.ndarray:
    """A bitmap of fixed size with the bit of each row's hash set."""
    bit = hashed.bitwiseAND(F.lit(BITMAP_BITS - 1))
    chunks = (rows.select((F.shiftright(bit, 15)).alias("chunk"), (bit % CHUNK_BITS).alias("bit"))
              .groupBy("chunk").agg(F.bitmap_construct_agg("bit").alias("bits")).toPandas())
    bitmap = np.zeros((BITMAP_BITS // CHUNK_BITS, CHUNK_BITS // 8), "u1")
    for chunk, bits in zip(chunks["chunk"], chunks["bits"]):
        bitmap[chunk] = np.frombuffer(bits, "u1")
    return bitmap.reshape(-1)


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(BITMAP_BITS - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("u1")) & 1 > 0


def _always(group: np.ndarray, value: np.ndarray, present: np.ndarray, groups: int) -> pa.Array:
    """The neighbour that all occurrences of a phrase share; null where they differ."""
    one = np.zeros(groups, "u8")
    one[group] = value
    differs = np.zeros(groups, "?")
    differs[group[~present | (one[group] != value)]] = True
    return pa.array(one.view("i8"), mask=differs)


def _phrases(words: Words, lengths: range, bitmaps: dict) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that begin or end with a searched word."""
    hashes = words.hashes()
    usual, sought = (_has(bitmaps[name], hashes)[words.code] for name in ("frequent", "sought"))
    code, total = words.code.astype("i8"), len(words.code)
    if total < 2 or not sought.any():
        return
    joined = words.piece[1:] == words.piece[:-1]
    grows = joined & usual[1:] & usual[:-1]
    by_word = hashes[words.code]
    if lengths[0] > 2:  # pairs that were counted must be frequent
        counted = grows & (sought[1:] | sought[:-1])
        pair = _turned(by_word[:-1]) ^ by_word[1:]
        grows[counted] = _has(bitmaps["pairs"], pair[counted])
    at = np.flatnonzero(grows)
    group = code[at]
    for length in range(2, lengths[-1] + 1):
        if length > 2:
            on = at + length - 2 < total - 1
            on[on] = grows[at[on] + length - 2]
            at, group = at[on], group[on]
        group, firsts = pd.factorize(group * len(words.known) + code[at + length - 1])
        if length not in lengths or not len(at):
            continue
        chosen = sought[at] | sought[at + length - 1]
        own, where = pd.factorize(group[chosen])[0], at[chosen]
        if not len(where):
            continue
        count = np.bincount(own)
        place = np.zeros(len(count), "i8")
        place[own] = where
        parts = [words.known.take(pa.array(words.code[place + i])) for i in range(length)]
        if length < LONGEST:
            before, after = where - 1, np.minimum(where + length, total - 1)
            neighbours = [
                _always(own, by_word[before], (where > 0) & joined[before], len(count)),
                _always(own, by_word[after], (where + length < total) & joined[after - 1],
                        len(count))]
        else:
            neighbours = [pa.nulls(len(count), pa.int64())] * 2
        yield pa.RecordBatch.from_arrays(
            [pa.array([words.lang] * len(count)),
             pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
             .cast(pa.string()), pa.array(count), *neighbours],
            ["lang", "phrase", "n", "before", "after"])


def _count_phrases(texts: DataFrame, lengths: range, bitmaps: Broadcast, least: int) -> DataFrame:
    """(lang, phrase, f, within) of the frequent phrases; within: always in the same longer one."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _slices(batches):
            yield from _phrases(words, lengths, bitmaps.value)

    def same(side: str) -> Column:
        return ~F.bool_or(F.col(side).isNull()) & (F.min(side) == F.max(side))

    return (texts.mapInArrow(counted,
                             "lang string, phrase string, n long, before long, after long")
            .groupBy("lang", "phrase")
            .agg(F.sum("n").alias("f"), F.coalesce(same("before") | same("after"), F.lit(False))
                 .alias("within"))
            .where(F.col("f") >= least))


def _scored(phrases: DataFrame, frequent: DataFrame, limits: DataFrame) -> DataFrame:
    """The lowest-scoring cut of each phrase that begins and ends with a searched word."""
    words = F.split("phrase", " ")
    size = F.size(words)
    cuts = (phrases.where(~F.col("within"))
            .select("lang", "phrase", F.col("f").alias("a"), words.alias("words"),
                    F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", (F.size("words") - F.col("k") == 1).alias("last"),
                    F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first_part"),
                    F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")
                    .alias("second_part")))
    counts = frequent.unionByName(phrases.select("lang", "phrase", "f"))
    first = counts.select("lang", F.col("phrase").alias("first_part"), F.col("f").alias("l"))
    second = counts.select("lang", F.col("phrase").alias("second_part"), F.col("f").alias("r"))
    wide = {name: F.col(name).cast("decimal(18,0)") for name in "anlr"}
    score = F.call_function("div", wide["a"] * wide["n"] * 1000, wide["l"] * wide["r"])
    known = (cuts.join(first, ["lang", "first_part"]).join(second, ["lang", "second_part"])
             .join(limits.select("lang", "n", "most"), "lang"))
    return (known.where(((F.col("k") > 1) | (F.col("l") <= F.col("most")))
                        & (~F.col("last") | (F.col("r") <= F.col("most"))))
            .groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"),
                 F.count("*").alias("cuts"))
            .where(F.col("cuts") == F.size(words) - 1)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def _search(texts: DataFrame, frequent: DataFrame, limits: DataFrame, least: int,
            top: int) -> DataFrame:
    """The best phrases among those that begin and end with words counted ``most`` times or less."""
    sought = frequent.join(limits, "lang").where(F.col("f") <= F.col("most"))
    word = F.xxhash64("lang", "phrase")
    bitmaps = {"frequent": _bitmap(frequent, word), "sought": _bitmap(sought, word)}
    context = texts.sparkSession.sparkContext
    pairs = saved(_count_phrases(texts, range(2, 3), context.broadcast(bitmaps), least), "pairs")
    bitmaps = bitmaps | {"pairs": _bitmap(pairs, _pair_hash())}
    longer = saved(_count_phrases(texts, range(3, LONGEST + 1), context.broadcast(bitmaps), least),
                   "phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(pairs.unionByName(longer), frequent, limits)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def _first_limits(words: DataFrame, least: int) -> DataFrame:
    """(lang, n, highest, most): most bounds the counts of the words that are searched first."""
    by_size = (words.groupBy("lang", F.length(F.bin("f")).alias("bits"))
               .agg(F.sum("f").alias("part"), F.max("f").alias("highest"),
                    F.sum(F.when(F.col("f") >= least, F.col("f"))).alias("usable")))
    low = F.sum("usable").over(Window.partitionBy("lang").orderBy("bits"))
    every = Window.partitionBy("lang")
    return (by_size.withColumns({"low": low, "n": F.sum("part").over(every)})
            .groupBy("lang", "n")
            .agg(F.max("highest").alias("highest"),
                 F.max(F.when(F.coalesce("low", F.lit(0)) <= F.col("n") * FIRST_SHARE,
                              F.col("highest"))).alias("most"))
            .withColumn("most", F.coalesce("most", F.col("highest"))))


def collocations(docs: DataFrame, top: int = 2000, least: int = 100) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Ties go to the higher count, then to the smaller phrase in byte order.  ``l`` and ``r`` are
    the counts of the two parts at the lowest-scoring cut, the first of equals.  Documents without
    a language form the language ``und``; null and empty texts have no words.  Repeated rows count
    each time.  Other columns are not used; an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    words = saved(count_words(texts), "words")
    frequent = words.where(F.col("f") >= least)
    limits = saved(_first_limits(words, least), "limits")
    settled = None
    while True:
        found = saved(_search(texts, frequent, limits, least, top), "found")
        last = found.groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("last"))
        state = limits.join(last, "lang", "left")
        full, most = F.coalesce(F.col("found") >= top, F.lit(False)), F.col("most")
        reach = F.expr("1000 * cast(n AS decimal(18,0)) div (most + 1)")  # of phrases outside
        done = (most >= F.col("highest")) | (full & (F.col("last") > reach))
        state = saved(state.withColumn("done", done), "state")
        part = found.join(state.where("done").select("lang"), "lang", "left_semi")
        settled = part if settled is None else settled.unionByName(part)
        wider = F.when(full & (F.col("last") > 0), F.least(
            F.col("highest"), F.expr("1000 * cast(n AS decimal(18,0)) div greatest(last, 1)")))
        limits = state.where(~F.col("done")).select(
            "lang", "n", "highest", F.coalesce(wider, F.col("highest")).alias("most"))
        if limits.isEmpty():
            return settled.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
