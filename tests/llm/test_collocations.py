"""Collocations against counting every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from searchscope.llm import collocations


def expected(rows, top, least):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size])
                                             for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        usual = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        within = {part for p, c in usual.items() for part in (p[1:], p[:-1]) if f[part] == c}
        scored = []
        for p, a in usual.items():
            if p not in within:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s)
                   for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    common = [f"w{i}" for i in range(40)] + ["É", "a.b", "\x00"]
    weights = [1 / (i + 1) for i in range(len(common))]
    # Made-up passages that repeat as a whole or in part.
    passages = ["Alpha beta gamma delta epsilon zeta", "new york", "in new york", "New\tYork city",
                "a a a a a a a", "rare  pair! rare pair", "x1 x2\nx3 x4"]
    rows = []
    for i in range(500):
        words = pick.choices(common, weights, k=pick.randrange(30))
        words.insert(pick.randrange(len(words) + 1), pick.choice(passages))
        rows.append((" ".join(words), pick.choice(["en", "en", "en", "de", None])))
    return rows + [(None, "en"), ("", "fr"), (" ., ", "de"), ("w1 w2 " * 5000, "en")]


@pytest.mark.parametrize("top,least", [(2000, 10), (40, 10), (5, 4), (3, 30)])
def test_matches_counting_every_phrase(spark, documents, monkeypatch, rows, top, least):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 3000)
    docs = documents([(i, *r) for i, r in enumerate(rows)])
    found = collocations.collocations(docs, top, least).collect()
    assert sorted(map(tuple, found)) == expected(rows, top, least)


def test_empty_table(spark, documents):
    assert collocations.collocations(documents([])).count() == 0
