"""Language identification: held-out accuracy and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from searchscope.llm import language


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1",
                                           "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.where(held_out & F.col("lang").isNotNull()
                                         & F.col("text").isNotNull()), model)
    right, clear = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                             F.avg((~F.col("ambiguous")).cast("int"))).first()
    assert right > 0.99 and clear > 0.99


def test_codewords_are_apart():
    for n in (2, 3, 4, 6, 7, 40):
        codes = language.codewords(n)
        apart = [(a != b).mean() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(apart) >= 0.3


def test_odd_texts(documents):
    rows = [(1, "the cat and the dog", "en", None), (2, "der Hund und die Katze", "de", None),
            (3, None, "en", None), (4, "", None, None), (5, "123 !?", None, None),
            (6, "the dog and the cat " * 60_000, None, None), (None, "und der Hund", None, None)]
    docs = documents(rows).withColumn("score", F.lit("own"))
    found = {r.doc_id: r for r in language.identify(docs, language.fit(docs)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 6, None)] == ["en", "de", "en", "de"]
    assert all((found[i].lang_pred, found[i].score, found[i].ambiguous) == ("und", 0.0, True)
               for i in (3, 4, 5))
    kept = language.keep_identified(docs, language.fit(docs))
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "de", 6: "en", None: "de"}


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "text", None, None)])
    assert language.identify(docs, language.fit(docs)).first().lang_pred == "und"
    assert language.identify(documents([]), language.fit(documents([]))).count() == 0


def test_long_text_in_blocks(monkeypatch):
    text = "some words à propos " * 500
    whole = np.bincount(np.concatenate(list(language.ngram_buckets(text))))
    monkeypatch.setattr(language, "BLOCK", 1000)
    parts = np.bincount(np.concatenate(list(language.ngram_buckets(text))))
    assert np.abs(whole - parts[:len(whole)]).sum() < 0.01 * whole.sum()
