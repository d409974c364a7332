"""Byte-pair encoding and decoding of whole text columns.

A text is cut into words by the tokenizer's own rule and each word is encoded without
replaying its merges.  An Aho-Corasick automaton gives the longest vocabulary token at each
position; a token is accepted only if it is *compatible* with the token before it, which
means that merging the bytes of both yields exactly these two tokens.  If no token fits, the
encoder takes back the last one and tries its next shorter prefix.  Every position is given
up at most once, so a word takes linear time, and the outcome is the exact merge result.

All distinct words of a part of the texts are encoded side by side, one token of each at a time,
so that the tables are read in a few array operations.  Compatible pairs stand in a table of fixed
size, and nothing else is remembered between parts.

Decoding looks up each id's place in one block of token bytes through an offset table.

Token ids travel as one binary value per text: unsigned 32-bit integers, little-endian, the
layout of training shards (``numpy.frombuffer(value, "<u4")`` reads it).

Null and empty texts have no tokens and decode to an empty text.  Other columns, repeated
rows and the number of rows stay as they are; an existing column of the output's name is
replaced.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchscope.llm.units import as_objects, cut_units

#: Bytes of text encoded at once; a longer text is taken alone.
PART_BYTES = 1 << 20
#: Places for token pairs known as compatible or not, a power of two; 9 bytes each.  A pair takes
#: the place of another one with the same hash.
PAIR_SLOTS = 1 << 21
#: When so few words are left, each is finished by itself.
FEW_WORDS = 40
#: Tokens decoded at once, which bounds the index arrays of a very long text.
DECODE_BLOCK = 1 << 14
NEVER = 1 << 60
NONE = -1
#: Units of plain characters: their words need no Unicode tables.
PLAIN_UNIT = re.compile(" ?[!-~À-ÖØ-öø-ɏ]+").fullmatch
PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+"
                         "| ?[!-/:-@[-`{-~]+").findall
#: Stands between words while they are matched; no text holds this byte.
GAP = b"\xff"


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of each byte in byte-level vocabularies.

    Bytes that print keep their own character; the others take the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes texts with a byte-level BPE file."""

    def __init__(self, file: str):
        spec = json.loads(file)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], r) for r, (a, b) in enumerate(merges)}
        ids = {t: i for t, i in vocab.items()
               if t not in self.special and self._is_merge_result(i)}
        # By id; the last place stands for no token.
        self.size = np.zeros(2 + max(vocab.values()), "i8")
        self.shorter = np.full(len(self.size), NONE, "i8")
        # Tokens of one and two bytes are looked up, longer ones found by the automaton.
        self.one, self.two = np.full(256, NONE, "i8"), np.full(1 << 16, NONE, "i8")
        self.automaton = ahocorasick.Automaton()
        alphabet = byte_alphabet()
        for token, i in ids.items():
            self.size[i] = len(token)
            # The longest usable token that is a proper prefix of this one.
            self.shorter[i] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1)
                                    if token[:n] in ids), NONE)
            data = bytes(alphabet[c] for c in token)
            if GAP in data:
                continue
            if len(data) < 3:
                (self.one if len(data) == 1 else self.two)[int.from_bytes(data)] = i
            else:
                self.automaton.add_word(data.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.pairs = np.full(PAIR_SLOTS, NONE, "i8")
        self.fits = np.zeros(PAIR_SLOTS, "?")
        self.words = Tokenizer.from_str(file).pre_tokenizer.pre_tokenize_str
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split

    def _edge(self, token: int, side: int, until: int = NEVER) -> list[tuple[int, int]]:
        """Tokens that stand at one edge while a token is merged, each with the rank of the
        merge that takes it up.  side 0: left edge, 1: right edge."""
        edge = [(token, until)]
        while token in self.parts:
            until, token = self.parts[token][2], self.parts[token][side]
            edge.append((token, until))
        return edge

    def _crossed(self, left: list, right: list, own: tuple | None = None) -> bool:
        """Whether a merge joins the two sides before the merges inside them are done.

        Merges run by rank and, at equal rank, from left to right."""
        for a, a_until in left:
            for b, b_until in right:
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until and (a, b) != own:
                    return True
        return False

    def _is_merge_result(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token."""
        if token not in self.parts:
            return True
        a, b, rank = self.parts[token]
        return not self._crossed(self._edge(a, 1, rank), self._edge(b, 0, rank), (a, b))

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of two tokens gives these two tokens again, for each pair."""
        pair = (left << 32) | right
        slot = ((pair * 0x9E3779B1) ^ (pair >> 29)) & (len(self.pairs) - 1)
        fits = self.fits[slot]
        new = np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            missing, place = np.unique(pair[new], return_inverse=True)
            found = np.fromiter((not self._crossed(self._edge(p >> 32, 1),
                                                   self._edge(p & 0xFFFFFFFF, 0))
                                 for p in missing.tolist()), "?", len(missing))
            fits[new] = found[place]
            self.pairs[slot[new]] = pair[new]
            # Of several new pairs for one place the last stays, with its own answer.
            self.fits[slot[new]] = fits[new]
        return fits

    def _longest(self, text: bytes) -> np.ndarray:
        """The longest token that begins at each place."""
        data = np.frombuffer(text, "u1").astype("i8")
        longest = np.append(self.one[data], NONE)
        two = self.two[(data[:-1] << 8) | data[1:]]
        longest[:-2] = np.where(two == NONE, longest[:-2], two)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text.decode("latin-1"))),
                            "i8").reshape(-1, 2)
        # Matches come by their end, so the longest from each place is written last.
        longest[found[:, 0] + 1 - self.size[found[:, 1]]] = found[:, 1]
        return longest

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact merge results of words: all ids in one array, and how many each word has."""
        text = GAP.join(words)
        sizes = np.fromiter(map(len, words), "i8", len(words))
        begin = np.cumsum(sizes + 1) - sizes - 1
        stop, longest = begin + sizes, self._longest(text)
        token = np.full(len(text) + 1, NONE, "i8")  # accepted tokens by their first place
        before = np.zeros(len(text) + 1, "i8")  # where the token that ends at a place begins
        closed = np.zeros(len(text) + 1, "?")
        word, at, tried = np.arange(len(words)), begin.copy(), longest[begin]
        while len(word) > FEW_WORDS:
            end = at + self.size[tried]
            fits = (tried != NONE) & ~closed[end]
            later = np.flatnonzero(fits & (at > begin[word]))
            fits[later] = self.compatible(token[before[at[later]]], tried[later])
            # Nothing fits: give the place up and shorten the token before it.
            stuck = ~fits & (tried == NONE)
            place = at[stuck]
            closed[place] = True
            place = before[place]
            tried[~fits & ~stuck] = self.shorter[tried[~fits & ~stuck]]
            tried[stuck], at[stuck] = self.shorter[token[place]], place
            token[place] = NONE
            token[at[fits]] = tried[fits]
            before[end[fits]] = at[fits]
            at[fits], tried[fits] = end[fits], longest[end[fits]]
            left = ~fits | (at < stop[word])
            word, at, tried = word[left], at[left], tried[left]
        for i in word.tolist():
            self._encode_one(token[begin[i]:stop[i]], longest[begin[i]:stop[i]].tolist())
        used = np.flatnonzero(token != NONE)
        return token[used].astype("u4"), np.bincount(np.searchsorted(begin, used, "right") - 1,
                                                     minlength=len(words))

    def _encode_one(self, token: np.ndarray, longest: list[int]) -> None:
        """The same for one word, whose tokens are written to their first places."""
        ids, starts, closed, at, tried = [], [], set(), 0, longest[0]
        size, shorter, known = self.size.item, self.shorter.item, {}
        while at < len(longest):
            while tried != NONE:
                if at + size(tried) not in closed:
                    pair = (ids[-1], tried) if ids else None
                    if pair and pair not in known:
                        known = known if len(known) < 10_000 else {}
                        known[pair] = not self._crossed(self._edge(pair[0], 1),
                                                        self._edge(pair[1], 0))
                    if not pair or known[pair]:
                        break
                tried = shorter(tried)
            if tried == NONE:
                closed.add(at)
                at, tried = starts.pop(), shorter(ids.pop())
                continue
            ids.append(tried)
            starts.append(at)
            at += size(tried)
            tried = longest[at] if at < len(longest) else NONE
        token[:] = NONE
        token[starts] = ids

    def _words_of(self, unit: str) -> list[str]:
        if PLAIN_UNIT(unit):
            return PLAIN_WORDS(unit)
        return [unit[low:high] for _, (low, high) in self.words(unit)]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Encode texts without special strings."""
        units, owner = cut_units([text.encode() for text in texts])
        split = [self._words_of(unit) for unit in as_objects(units.dictionary)]
        if not split:
            return [b""] * len(texts)
        words = pa.array(chain.from_iterable(split), pa.large_string()).dictionary_encode()
        ids, count = self.encode_words(as_objects(words.dictionary.cast(pa.large_binary())))

        def lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), values)

        # Ids by word, then by unit, then of the texts' units in order.
        by_word = lists(count, pa.array(ids)).take(words.indices)
        unit_words = lists(np.fromiter(map(len, split), "i8", len(split)),
                           pa.array(pc.list_value_length(by_word)))
        sizes = np.add.reduceat(unit_words.flatten().to_numpy(), unit_words.offsets.to_numpy()[:-1])
        by_unit = lists(sizes, by_word.flatten()).take(units.indices)
        ends = np.cumsum(np.bincount(owner, sizes[units.indices.to_numpy()],
                                     len(texts)).astype("i8")) * 4
        data = by_unit.flatten().to_numpy().tobytes()
        return [data[low:high] for low, high in zip([0, *ends.tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts; a special string in one is its own token."""
        done = []
        for part in _parts(texts):
            cut = [self.cut(text) if any(s in text for s in self.special) else [text]
                   for text in part]
            plain = iter(self._encode_plain([p for pieces in cut for p in pieces
                                             if p not in self.special]))
            done += [b"".join([np.uint32(self.special[p]).tobytes() if p in self.special
                               else next(plain) for p in pieces]) for pieces in cut]
        return done


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded size."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > PART_BYTES:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


class Decoder:
    """Turns ids back into text through an offset table into one block of token bytes."""

    def __init__(self, file: str):
        spec, alphabet = json.loads(file), byte_alphabet()
        tokens = {i: bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.block = np.frombuffer(b"".join(ordered), "u1")
        self.offset = np.cumsum([0, *map(len, ordered)], dtype="i4")

    def decode(self, data: bytes) -> str:
        ids, parts = np.frombuffer(data, "<u4"), []
        for at in range(0, len(ids), DECODE_BLOCK):
            some = ids[at:at + DECODE_BLOCK]
            start, size = self.offset[some], self.offset[some + 1] - self.offset[some]
            end = np.cumsum(size, dtype="i4")
            parts.append(self.block[np.repeat(start - end + size, size)
                                    + np.arange(end[-1], dtype="i4")].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


def load(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file, a few MB whatever the data, to the executors once."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"file": file.read()})


def _kept(tokenizer: Broadcast, kind: type):
    """The worker's encoder or decoder, built once and kept with the broadcast file."""
    tables = tokenizer.value
    if kind.__name__ not in tables:
        tables[kind.__name__] = kind(tables["file"])
    return tables[kind.__name__]


def encode(docs: DataFrame, tokenizer: Broadcast, text: str = "text",
           ids: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column."""
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(_kept(tokenizer, Encoder).encode(texts.fillna("").tolist()))

    return docs.withColumn(ids, encoded(F.col(text)))


def decode(docs: DataFrame, tokenizer: Broadcast, ids: str = "token_ids",
           text: str = "decoded_text") -> DataFrame:
    """Add the text that a column of token ids stands for."""
    @F.pandas_udf("string")
    def decoded(values: pd.Series) -> pd.Series:
        return values.fillna(b"").map(_kept(tokenizer, Decoder).decode)

    return docs.withColumn(text, decoded(F.col(ids)))


def encode_checked(docs: DataFrame, tokenizer: Broadcast, text: str = "text",
                   ids: str = "token_ids", exact: str = "decodes_exactly") -> DataFrame:
    """Add the token ids of a text column and whether they decode to the same text.

    The decoded texts stay in the Python worker, which takes less memory than ``decode``."""
    @F.pandas_udf("ids binary, exact boolean")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        whole = texts.fillna("").tolist()
        found = _kept(tokenizer, Encoder).encode(whole)
        decode = _kept(tokenizer, Decoder).decode
        return pd.DataFrame({"ids": pd.Series(found, dtype=object),
                             "exact": pd.Series([decode(own) == known for own, known
                                                 in zip(found, whole)], dtype=bool)})

    # Spark may repeat a deterministic function for each field of its result.
    found = docs.withColumn("_encoded", encoded.asNondeterministic()(F.col(text)))
    return found.withColumns({ids: F.col("_encoded.ids"), exact: F.col("_encoded.exact")}
                             ).drop("_encoded")
