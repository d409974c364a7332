"""License scan against a plain search for the phrases."""

import random
import re

from searchscope.llm import licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
# Made-up texts: license words, near misses and characters with unusual lower-case forms.
PARTS = ["MIT License", "apache-license", "GNU General Public License", "CC BY", "cc", "by", "mit",
         "license", "gnu", "general", "public", "LİCENSE", "\u212a", "é", "1", ".", "\n",
         "ISC license", "Redistribution and use in source and binary forms", "the"]


def expected(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lowered)
    places = sorted((x.key, i) for x in licenses.LICENSES
                    for i in range(len(words)) if words[i:i + len(x.key.split())] == x.key.split())
    return len(words), places


def test_finds_every_place(spark, documents):
    pick = random.Random(5)
    texts = [None, "", " .", "MIT License", "x " * 50_000 + "released under the MIT license " * 500]
    texts += [" ".join(pick.choices(PARTS, k=pick.randrange(25))) for _ in range(400)]
    docs = documents([(i, t) for i, t in enumerate(texts)] + [(3, texts[3])])
    rows = licenses.scan(docs, licenses.rarity(docs)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert (row.n_words, sorted((m.phrase, m.word) for m in row.licenses)) == expected(row.text)
        assert all(0 <= m.score <= 1 for m in row.licenses)


def test_notice_around_the_phrase_raises_the_score(spark, documents):
    docs = documents([(1, "Released under the MIT License."), (2, "no mit license here"), (3, "a")])
    rows = {r.doc_id: r.licenses for r in licenses.scan(docs, licenses.rarity(docs)).collect()}
    assert abs(rows[1][0].score - 1) < 1e-9 and 0 < rows[2][0].score < 1 and rows[3] == []


def test_empty_table(spark, documents):
    docs = documents([])
    assert licenses.scan(docs, licenses.rarity(docs)).count() == 0
