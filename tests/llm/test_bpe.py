"""Encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from searchscope.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "b", "é", " ", "\n", " ", "'s", "x", "ß", "漢", "\U0001f600", "1", "\x00", "th",
         "՘", "\x1c", "\x85", "<|endoftext|>", "<|", "\t", "　", "ing", ".", ","]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_matches_the_library(spark, documents, library):
    pick = random.Random(3)
    texts = [None, "", " ", "a" * 50_000, "The thing. " * 30_000]
    texts += ["".join(pick.choices(PARTS, k=pick.randrange(40))) for _ in range(5000)]
    tokenizer = bpe.load(spark, PATH)
    done = bpe.decode(bpe.encode(documents(list(enumerate(texts))), tokenizer), tokenizer)
    rows = {r.doc_id: r for r in done.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == ids, text
        assert rows[i].decoded_text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("few", [0, 3, 10 ** 6])
def test_small_tables_and_parts_change_nothing(monkeypatch, library, few):
    monkeypatch.setattr(bpe, "PAIR_SLOTS", 8)
    monkeypatch.setattr(bpe, "PART_BYTES", 200)
    monkeypatch.setattr(bpe, "FEW_WORDS", few)
    with open(PATH, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    pick = random.Random(4)
    letters = "etaoinshrdlu" * 3 + "éßxqz  ."
    texts = ["".join(pick.choices(letters, k=pick.randrange(60))) for _ in range(800)]
    texts += ["some words. come and some go, some stay; words. " * 3, "", "a" * 500]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text).ids


def test_checked_encoding_gives_the_same_ids(spark, documents):
    tokenizer = bpe.load(spark, PATH)
    docs = documents(list(enumerate([None, "", "Some text.", "é 漢 <|endoftext|>"])))
    plain = bpe.encode(docs, tokenizer).select("doc_id", "token_ids")
    checked = bpe.encode_checked(docs, tokenizer)
    assert sorted(checked.select("doc_id", "token_ids").collect()) == sorted(plain.collect())
    assert checked.where("decodes_exactly").count() == 4


def test_empty_table(spark, documents):
    tokenizer = bpe.load(spark, PATH)
    assert bpe.decode(bpe.encode(documents([]), tokenizer), tokenizer).count() == 0
