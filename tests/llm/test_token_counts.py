"""Token counts against the tokenizers library, with and without stored counts."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchscope.llm import queries, token_counts
from searchscope.llm.token_counts import CACHE, count_tokens
from searchscope.session import work_dir

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " \n ", "Plain words, here.", "Plain  words,\nhere.", "<|endoftext|>x",
         "<|ENDOFTEXT|>x", "é ́a café　\u0085x", "it's 123", "wörd " * 20_000]


def check(spark, documents, path, drops_space):
    pick = random.Random(2)
    texts = TEXTS + ["".join(pick.choices(["a", " ", "\t", "'ll", "́", "É", "1", "<|", "|>"],
                                          k=20)) for _ in range(500)]
    rows = list(enumerate(texts)) + [(3, "again"), (None, "no id"), (None, "Plain words, here.")]
    cache = work_dir(spark, "test-counts")
    library = Tokenizer.from_file(path)
    expected = sorted((str(i), len((t or "").encode()), len(library.encode(
        t or "", add_special_tokens=False).ids)) for i, t in rows)
    for _ in range(2):
        found = count_tokens(documents(rows), path, cache, drops_space)
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found.collect()) == expected
    stored = spark.read.schema(CACHE).parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()  # each text once
    return cache, rows


def test_tokenizer_that_drops_white_space(spark, documents):
    check(spark, documents, WORDS, True)


def test_tokenizer_that_keeps_white_space(spark, documents):
    cache, rows = check(spark, documents, BYTES, False)
    before = spark.read.schema(CACHE).parquet(cache).count()
    count_tokens(documents(rows[:50]), WORDS, cache, True)  # another tokenizer shares nothing
    kinds = spark.read.schema(CACHE).parquet(cache).groupBy("tokenizer").count().collect()
    assert len(kinds) == 2 and before in {k["count"] for k in kinds}


def test_stored_counts_are_used(spark, documents):
    cache = work_dir(spark, "test-counts")
    count_tokens(documents([(1, "some text")]), BYTES, cache)
    altered = spark.read.schema(CACHE).parquet(cache).withColumn("n_tokens", F.lit(99))
    other = work_dir(spark, "test-counts")
    altered.write.parquet(other)
    assert count_tokens(documents([(5, "some text")]), BYTES, other).first().n_tokens == 99


def test_later_runs_find_the_stored_counts(spark, monkeypatch):
    stored, read = [], token_counts.read_cache

    def counted_read(docs, path):
        stored.append(read(docs, path).count())
        return read(docs, path)

    monkeypatch.setattr(token_counts, "read_cache", counted_read)
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first, second = (sorted(map(str, queries.document_token_counts(spark, root).collect()))
                     for _ in range(2))
    assert first == second
    assert stored[1] == stored[2] == stored[3] > 0  # before and after each run


def test_empty_table(spark, documents):
    assert count_tokens(documents([]), BYTES, work_dir(spark, "test-counts")).count() == 0


def test_long_pieces_are_not_remembered():
    with open(WORDS, encoding="utf-8") as opened:
        counter = token_counts.Counter(opened.read(), True)
    long = "word" * 1000
    first = counter.count([f"a {long} b", long])
    assert counter.count([f"a {long} b", long]) == first
    assert set(counter.pieces) == {"a", "b"}
