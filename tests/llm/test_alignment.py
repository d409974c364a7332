"""Token alignment against a plain comparison of byte ranges."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from searchscope.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name)
         for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts, among them characters that one tokenizer changes.
PARTS = ["The", " thing", "ing", " ", "  ", "\n", "é", "漢字", "\U0001f600", "▁", "\x00", "<s>",
         "<|endoftext|>", "</s>", "1", "\t", ".", " ", "unbelievably", "<0x0A>", "ﬁ", "é ", "\u00a0 ", "\u3000 x", "\x1c "]


def expected(texts):
    """What the alignment returns, from all pairs of tokens of each text."""
    with open(PATHS[0], "rb") as a, open(PATHS[1], "rb") as b:
        tokens = [kind(file.read()).tokens for kind, file in
                  ((alignment.ByteTokenizer, a), (alignment.PieceTokenizer, b))]
    library = Tokenizer.from_file(PATHS[0])
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    documents, counts = [], Counter()
    for text in texts:
        spans, text = [], text or ""
        for known, ids in zip(tokens, (library.encode(" " + text, add_special_tokens=False).ids,
                                       pieces.encode(text))):
            end, own = 0, []
            for i in ids:
                own.append((i, end, end + len(known[i])))
                end = own[-1][2]
            whole = b"".join(known[i] for i in ids) == b" " + text.encode()
            spans.append(own if text and whole else None)
        a, b = spans if None not in spans else ([], [])
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high)
                           for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        counts.update(links)
        documents.append((len(a), len(b), links, ";".join(groups)))
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    return [(a, b, groups.count(";") + bool(groups), len(links),
             sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for a, b, links, groups in documents]


@pytest.mark.parametrize("common_links", [alignment.COMMON_LINKS, 20, 0])
def test_matches_all_pairs(spark, documents, monkeypatch, common_links):
    monkeypatch.setattr(alignment, "SLICE_BYTES", 300)
    pick = random.Random(7)
    texts = [None, "", " ", "a" * 3000, "same text", "same text"]
    texts += ["".join(pick.choices(PARTS, k=pick.randrange(20))) for _ in range(300)]
    docs = documents(list(enumerate(texts)))
    rows = {r.doc_id: tuple(r)[1:] for r in alignment.align(
        docs, alignment.load(spark, *PATHS), common_links).collect()}
    assert [rows[i] for i in range(len(texts))] == expected(texts)
    assert sum(n > 0 for n, *_ in rows.values()) > 150


def test_byte_tokenizer_gives_the_library_ids():
    library = Tokenizer.from_file(PATHS[0])
    library.encode_special_tokens = True
    with open(PATHS[0], "rb") as file:
        own = alignment.ByteTokenizer(file.read())
    pick = random.Random(1)
    texts = ["", "x" * 50_000, "ab" * 20_000, " " * 20_000]
    texts += ["".join(pick.choices(PARTS + ["'s", "th", "er", "\u00a0", "\x85", "a", "b", "-"],
                                   k=pick.randrange(40))) for _ in range(5000)]
    for text in texts:
        expected = library.encode(" " + text, add_special_tokens=False).ids
        assert own.encode([" " + text])[0].tolist() == expected


def test_rows_without_a_key_each_count(spark, documents):
    docs = documents([(None, "some text"), (None, "some text"), (1, "some text")])
    rows = alignment.align(docs, alignment.load(spark, *PATHS), 0).collect()
    assert len(rows) == 3 and len({tuple(r)[1:] for r in rows}) == 1


def test_empty_table(spark, documents):
    assert alignment.align(documents([]), alignment.load(spark, *PATHS)).count() == 0
