"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes, a space and then the text.  A *link* is a pair of tokens, one
of each, whose bytes overlap; a *group* is a stretch between two places where both end a token.
How often two tokens are linked in all texts tells which token of one vocabulary stands for a
token of the other.

The work runs on Arrow tables inside Spark's tasks.  Token lists are flattened, running sums of
the tokens' lengths give where each ends within its document, and a hash join on (document, end)
brings both sides together: every row of the outer join is one link, every match closes a group.
Tasks count the links of their rows, Spark merges the counts.

The counts of the commonest links, a table of bounded size, go to every task; the other links of
each document meet their counts in a shuffled join.

Null and empty texts have no tokens, nor have texts that one of the tokenizers changes, so that
its tokens don't give back the same bytes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchscope.llm.bpe import byte_alphabet
from searchscope.llm.tables import saved
from searchscope.llm.units import as_objects, cut_units

#: Bytes of text, or of token ids, that a task handles at once; a longer text is taken alone.
SLICE_BYTES = 1 << 20
#: Token ids in storage.
ID = "<u4"
#: Links whose counts are sent to every task, 24 bytes each.
COMMON_LINKS = 1_000_000
#: How byte-level tokenizers cut a text into words before they merge bytes.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LINKS = "row long, doc_id long, a binary, b binary, closes binary"
COUNTS = pa.schema({"a": pa.int32(), "b": pa.int32(), "n": pa.int64()})
#: What a link's end closes.
CLOSES_A, CLOSES_B, CLOSES_GROUP = 1, 2, 3


class ByteTokenizer:
    """A byte-level tokenizer file; special strings inside texts are plain text.

    The file's merges are handed to a faster encoder, which merges by rank too."""

    def __init__(self, file: bytes):
        spec, alphabet = json.loads(file), byte_alphabet()
        vocab, special = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
        merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m)
                  for m in spec["model"]["merges"]]
        ranked = [*alphabet, *merges]
        self.tokens = [b""] * (1 + max(vocab.values()))
        for token in vocab.keys() - special:
            self.tokens[vocab[token]] = bytes(alphabet[c] for c in token)
        self.ids = np.array([vocab[token] for token in ranked], "i4")
        self.encoder = tiktoken.Encoding("merges", pat_str=WORDS, special_tokens={},
                                         mergeable_ranks={self.tokens[i]: rank for rank, i
                                                          in enumerate(self.ids.tolist())})

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in one array, and how many each unit has."""
        ranks = [self.encoder.encode_ordinary(unit) for unit in units]
        return self.ids[_joined(ranks)], np.fromiter(map(len, ranks), "i8", len(ranks))


class PieceTokenizer:
    """A sentencepiece model, which puts the space before the text by itself."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.tokens = [self._bytes(i) for i in range(self.model.get_piece_size())]
        self.space = self.model.piece_to_id("▁")

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        if self.model.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in one array, and how many each unit has."""
        ids = self.model.encode([unit[1:] for unit in units], out_type=int, num_threads=1)
        ids = [own or [self.space] for own in ids]
        return _joined(ids), np.fromiter(map(len, ids), "i8", len(ids))


def _joined(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), "i4")


def load(spark: SparkSession, byte_path: str, piece_path: str) -> Broadcast:
    """Send both tokenizer files, a few MB whatever the data, to the executors once."""
    files = []
    for path in (byte_path, piece_path):
        with open(path, "rb") as file:
            files.append(file.read())
    return spark.sparkContext.broadcast({"files": files})


def _tokenizers(shared: Broadcast) -> list:
    kept = shared.value
    if "built" not in kept:
        byte_file, piece_file = kept["files"]
        kept["built"] = [ByteTokenizer(byte_file), PieceTokenizer(piece_file)]
        kept["lengths"] = [pa.array(map(len, t.tokens), pa.int64()) for t in kept["built"]]
    return kept["built"]


def _token_ends(unit: np.ndarray, doc: np.ndarray, ids: pa.ListArray, lengths: pa.Array,
                name: str) -> pa.Table:
    """One row per token: its document's place in the slice, where it ends there, and its id."""
    lists = ids.take(pa.array(unit))
    flat, doc = lists.flatten(), doc[pc.list_parent_indices(lists).to_numpy()]
    total = np.cumsum(pc.take(lengths, flat).to_numpy())
    new = np.flatnonzero(np.diff(doc, prepend=-1))
    before = np.repeat(np.concatenate([[0], total])[new], np.diff(np.append(new, len(doc))))
    return pa.table({"doc": doc, "end": total - before, name: flat})


def _links(texts: list[bytes], shared: Broadcast) -> list[pa.Array]:
    """Both token ids and what closes, for each link of each text, packed into bytes."""
    sides = _tokenizers(shared)
    units, doc = cut_units([b" " + text for text in texts])
    distinct = as_objects(units.dictionary)
    unit, exact, lists = units.indices.to_numpy(), np.ones(len(distinct), "?"), []
    for side in sides:
        ids, count = side.encode(distinct)
        offsets = np.concatenate([[0], np.cumsum(count)])
        tokens = [side.tokens[i] for i in ids.tolist()]
        exact &= [b"".join(tokens[low:high]) == own.encode()
                  for own, low, high in zip(distinct, offsets.tolist(), offsets[1:].tolist())]
        lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)))
    usable = np.array([len(text) > 0 for text in texts])
    usable[doc[~exact[unit]]] = False
    unit, doc = unit[usable[doc]], doc[usable[doc]]
    a, b = (_token_ends(unit, doc, ids, lengths, name)
            for ids, lengths, name in zip(lists, shared.value["lengths"], "ab"))
    both = a.join(b, ["doc", "end"], join_type="full outer", use_threads=False).combine_chunks()
    doc = both["doc"].to_numpy()
    order = np.argsort((doc << 32) + both["end"].to_numpy(), kind="stable")
    both = both.take(pa.array(order))
    closes = sum(pc.is_valid(both[name]).to_numpy().astype("u1") * flag
                 for name, flag in (("a", CLOSES_A), ("b", CLOSES_B)))
    # A token covers all ends since the one before it, so the next token stands at each gap.
    columns = [pc.fill_null_backward(both[name]).to_numpy().astype(ID) for name in "ab"]
    first = np.searchsorted(doc[order], np.arange(len(texts) + 1))
    return [_packed(column, first) for column in (*columns, closes.astype("u1"))]


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The values of each document as one binary value; first: where the documents begin."""
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(first) - 1,
        [None, pa.py_buffer((first * values.itemsize).astype("i4")), pa.py_buffer(values)])


def _unpacked(column: pa.Array, kind: str) -> pa.ListArray:
    """The lists that ``_packed`` stored."""
    data = b"".join(column.to_pylist())
    sizes = pc.binary_length(column).to_numpy() // np.dtype(kind).itemsize
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                    pa.array(np.frombuffer(data, kind)))


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with a bounded size of one column; a longer value stands alone."""
    for batch in batches:
        start = size = 0
        for i, length in enumerate(pc.binary_length(batch[column]).to_pylist()):
            if size and size + length > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length
        if start < len(batch):
            yield batch.slice(start)


def _links_of(batch: pa.RecordBatch) -> list[pa.ListArray]:
    return [_unpacked(batch[name], kind) for name, kind in (("a", ID), ("b", ID), ("closes", "u1"))
            if name in batch.schema.names]


def link_tokens(docs: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """One row per document with its links in text order: ids a and b, and what each closes,
    each as a binary value."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *_links(texts, tokenizers)],
                ["row", "doc_id", "a", "b", "closes"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"),
                        F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(linked, LINKS)


def count_links(links: DataFrame) -> DataFrame:
    """(a, b, count, best) for every pair of linked tokens; best: no other a has b more often."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "a"):
            a, b = _links_of(batch)
            pairs = pa.table({"a": a.flatten(), "b": b.flatten()})
            sums = pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from sums.rename_columns(["a", "b", "n"]).cast(
                COUNTS).to_batches()

    counts = (links.select("a", "b").mapInArrow(counted, "a int, b int, n long")
              .groupBy("a", "b").agg(F.sum("n").alias("count")))
    counts = saved(counts, "link-counts")
    # At most one row per token of the second vocabulary.
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count",
                                            (F.col("count") == F.col("highest")).alias("best"))


def _common_from(counts: DataFrame, most: int) -> int:
    """The least power of two such that at most ``most`` links are as frequent."""
    sizes = (counts.groupBy(F.length(F.bin("count")).alias("bits")).count()
             .orderBy(F.desc("bits")).collect())
    total, least = 0, 1 << 62
    for row in sizes:  # at most 63 rows
        total += row["count"]
        if total > most:
            return least
        least = 1 << (row["bits"] - 1)
    return 1


def _group_text(a: pa.ListArray, b: pa.ListArray, closes: pa.ListArray) -> pa.Array:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    flags = closes.flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(flags == CLOSES_GROUP)])
    sides = []
    for ids, flag in ((a, CLOSES_A), (b, CLOSES_B)):
        own = (flags & flag) > 0
        tokens = ids.flatten().filter(pa.array(own)).cast(pa.string())
        closing = np.flatnonzero(flags[own] == CLOSES_GROUP) + 1
        offsets = pa.array(np.concatenate([[0], closing]), pa.int32())
        sides.append(pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), ","))
    groups = pc.binary_join_element_wise(*sides, "|")
    first = pa.array(ends[a.offsets.to_numpy()], pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(first, groups), ";")


def align(docs: DataFrame, tokenizers: Broadcast, common_links: int = COMMON_LINKS) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    ``groups`` holds the token ids of each group as text.  ``count_sum`` adds up how often each of
    the document's links occurs in all documents; ``n_best`` counts those links whose second token
    is linked with no other first token more often.  Repeated rows, and rows that share a doc_id,
    each count; other columns are not used; an empty table gives an empty result.
    """
    links = saved(link_tokens(docs, tokenizers), "links")
    counts = saved(count_links(links), "best-links")
    least = _common_from(counts, common_links)
    common = counts.where(F.col("count") >= least).toPandas()
    keys = (common["a"].to_numpy("i8") << 32) | common["b"].to_numpy("i8")
    order = np.argsort(keys)
    table = links.sparkSession.sparkContext.broadcast(
        (keys[order], common["count"].to_numpy("i8")[order], common["best"].to_numpy("?")[order]))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, count, best = table.value
        for batch in _slices(batches, "a"):
            a, b, closes = _links_of(batch)
            flags, first = closes.flatten().to_numpy(), a.offsets.to_numpy()
            pairs = ((a.flatten().to_numpy().astype("i8") << 32) | b.flatten().to_numpy())
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), "?")

            def per_doc(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values, dtype="i8")])[first])

            rest = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(~known)])[first], pa.int32()),
                pa.array(pairs[~known]))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *map(pa.array, (
                    per_doc(flags & CLOSES_A > 0), per_doc(flags & CLOSES_B > 0),
                    per_doc(flags == CLOSES_GROUP), np.diff(first).astype("i8"),
                    per_doc(best[at] & known if len(keys) else known),
                    per_doc(np.where(known, count[at], 0) if len(keys) else known))),
                 _group_text(a, b, closes), rest],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                 "groups", "rest"])

    result = links.mapInArrow(looked_up, "row long, doc_id long, n_a long, n_b long, "
                              "n_groups long, n_links long, n_best long, count_sum long, "
                              "groups string, rest array<long>")
    if least > 1:  # rarer links are looked up by a join
        rare = (result.select("row", F.explode("rest").alias("pair"))
                .groupBy("row", "pair").agg(F.count("*").alias("n")))
        pair = F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b"))
        rare = (rare.join(counts.where(F.col("count") < least)
                          .select(pair.alias("pair"), "count", "best"), "pair")
                .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0))
                                    .alias("more_best"),
                                    F.sum(F.col("n") * F.col("count")).alias("more_sum")))
        result = result.join(rare, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))})
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         "groups")
