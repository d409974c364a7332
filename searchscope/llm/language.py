"""Language identification by error-correcting output codes.

Every learned language has a codeword of +1 and -1.  Each position of the code is a binary
question, "does the text belong to one of these languages?", answered by its own n-gram
classifier.  Decoding sums a loss over the positions for each codeword, weighted by how well
each classifier separates the training texts, and takes the nearest codeword.  A wrong answer
in one position is outvoted by the others, and two codewords at almost the same distance mark
the text as ambiguous.

The classifiers are log-odds of hashed byte n-grams, letters only, averaged over a text.  They
are fitted on at most about ``DOCS_PER_LANGUAGE`` labelled documents of each language, picked
by a hash of their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchscope.llm.tables import in_share

DOCS_PER_LANGUAGE = 4000
BUCKETS = 1 << 15
#: Bytes of text turned into n-grams at once, which bounds the memory of a long text.
BLOCK = 1 << 20
#: Least relative distance between the two nearest codewords.
CLEAR = 0.05
UNKNOWN = "und"
A_LETTER = regex.compile(r"\p{L}").search
#: ASCII letters in lower case and the bytes of other characters stay, the rest is a space.
LETTERS = np.array([c | 32 if chr(c).isalpha() and c < 128 else c if c >= 128 else 32
                    for c in range(256)], "u4")


@dataclass
class LanguageModel:
    """Languages, their codewords, the n-gram weights and the weight of each position."""

    languages: list[str]
    codes: np.ndarray      # language x position
    weights: np.ndarray    # bucket x position
    trust: np.ndarray      # position


def codewords(languages: int) -> np.ndarray:
    """Codewords that differ pairwise in about half of their positions.

    Up to six languages get every way to cut them into two groups; more get seeded random
    cuts into halves, sixteen for each doubling of the number."""
    if languages <= 6:
        rest = range(1, languages)
        cuts = [c for n in range(1, languages) for c in combinations(rest, n)] or [()]
        return np.array([[-1 if i in cut else 1 for cut in cuts] for i in range(languages)])
    pick = np.random.default_rng(languages)
    half = np.where(np.arange(languages) % 2, 1, -1)
    return np.array([pick.permutation(half)
                     for _ in range(16 * languages.bit_length())]).T


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the text's n-grams of one to four bytes' length, block by block."""
    data = text.encode()
    for at in range(0, len(data), BLOCK):
        b = LETTERS[np.frombuffer(data[max(0, at - 3):at + BLOCK], "u1")]
        b = np.concatenate([[32], b, [32]]).astype("u4")
        pair = b[:-1] * 257 + b[1:]
        three = pair[:-1] * 1031 + b[2:]
        four = three[:-1] * 1033 + b[3:]
        yield np.concatenate([(g * np.uint32(2654435761)) >> np.uint32(17)
                              for g in (pair, three, four)])


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from rows with text and lang; rows that lack either are not used."""
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in
                           (lang, DOCS_PER_LANGUAGE / sizes[lang])]
                         ) if languages else F.create_map()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                total = seen.setdefault(lang, np.zeros(BUCKETS, "i8"))
                for buckets in ngram_buckets(text):
                    total += np.bincount(buckets, minlength=BUCKETS)
        if seen:
            yield pd.DataFrame({"lang": list(seen), "counts": [t.tobytes() for t in seen.values()]},
                               dtype=object)

    counts = np.zeros((len(languages), BUCKETS))
    if languages:
        picked = rows.where(in_share(F.col("text"), share[F.col("lang")]))
        for r in picked.repartition(8).mapInPandas(count, "lang string, counts binary").collect():
            counts[languages.index(r["lang"])] += np.frombuffer(r["counts"], "i8")
    share_of = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.ones((0, 1))
    weights = np.zeros((BUCKETS, codes.shape[1]))
    for k, code in enumerate(codes.T):
        if len(set(code)) > 1:
            weights[:, k] = np.log(share_of[code > 0].mean(axis=0)
                                   / share_of[code < 0].mean(axis=0))
    # Mean answer of each classifier on each language, and how far the two groups lie apart.
    answers = share_of @ weights
    trust = np.array([max(answers[code > 0, k].min() - answers[code < 0, k].max(), 1e-3)
                      if len(set(code)) > 1 else 1.0 for k, code in enumerate(codes.T)])
    return LanguageModel(languages, codes, weights.astype("f4"), trust / trust.sum())


def predict_text(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    """(language, score, ambiguous) of one text."""
    if not text or not model.languages or not A_LETTER(text):
        return UNKNOWN, 0.0, True
    total, n = np.zeros(model.codes.shape[1]), 0
    for buckets in ngram_buckets(text):
        if len(buckets) > BUCKETS:  # long texts need no row of weights for each n-gram
            total += np.bincount(buckets, minlength=BUCKETS) @ model.weights
        else:
            total += model.weights[buckets].sum(axis=0, dtype="f8")
        n += len(buckets)
    loss = np.logaddexp(0, -4 * model.codes * (total / n)) @ model.trust
    order = np.argsort(loss, kind="stable")
    best = loss[order[0]]
    second = loss[order[1]] if len(order) > 1 else best + 1
    chance = np.exp(8 * (best - loss))
    return (model.languages[order[0]], float(1 / chance.sum()),
            bool(second - best < CLEAR * (second + best)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous; columns of these names are replaced.

    A null text or one without a letter gets ``und``, score 0 and counts as ambiguous, as does
    every text if the model has learned no language.
    """
    kept = docs.sparkSession.sparkContext.broadcast(model.__dict__)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        own = LanguageModel(**kept.value)
        return pd.DataFrame([predict_text(own, t) for t in texts],
                            columns=["lang_pred", "score", "ambiguous"]
                            ).astype({"lang_pred": object})

    # Spark repeats a deterministic function for each filter on its result.
    predicted = predicted.asNondeterministic()
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    return (docs.select(*(F.col(f"`{c}`") for c in columns), predicted("text").alias("_found"))
            .select(*(F.col(f"`{c}`") for c in columns), "_found.*"))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents in a clearly identified language; a missing lang is filled in."""
    found = identify(docs.select(F.struct("*").alias("row"), "text"), model)
    kept = found.where("not ambiguous").select("row.*", F.col("lang_pred").alias("_lang"))
    return kept.withColumn("lang", F.coalesce("lang", "_lang")).select(docs.columns)
