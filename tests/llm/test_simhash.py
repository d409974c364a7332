"""SimHash fingerprints and groups against a bit-by-bit version."""

import random

import pytest
import xxhash

from searchscope.llm import simhash
from searchscope.llm.tables import linked_groups


def plain_fingerprint(text, k=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


TEXTS = [None, "", "  \n", "One", "one", "ONE two", "Émile É x y z", "a b c " * 400,
         "a b c " * 401, "\U0001f600 ok fine then", "long " + "word " * 70000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint(text):
    assert simhash.fingerprint_of(text, 3) % 2 ** 64 == plain_fingerprint(text)


def test_groups_match_all_pairs(spark, documents):
    pick = random.Random(5)
    base = ["w%d" % pick.randrange(500) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    for i in range(20, 140):
        words = list(base) if i % 3 else ["v%d" % pick.randrange(90) for _ in range(30)]
        for _ in range(pick.randrange(4)):
            words[pick.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(25, rows[15][1]), (30, "same id, other text"), (None, rows[40][1]), (None, "alone")]
    found = simhash.near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    prints = {plain_fingerprint(t) for _, t in rows}
    group = plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert len(set(group.values())) < len(prints)  # some different fingerprints do link
    least = {}
    for i, t in rows:
        if i is not None:
            g = group[plain_fingerprint(t)]
            least[g] = min(i, least.get(g, i))
    expected = sorted((str(i), plain_fingerprint(t), str(least.get(group[plain_fingerprint(t)])))
                      for i, t in rows)
    assert sorted((str(r.doc_id), r.fingerprint % 2 ** 64, str(r.component_id))
                  for r in found) == expected


def test_one_document_of_each_group_stays(documents):
    rows = [(3, "a b c d"), (2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (7, "other words"),
            (None, "no id here"), (None, "no id here"), (8, None), (9, "")]
    kept = simhash.keep_one_each(documents(rows))
    assert kept.columns == documents([]).columns
    assert sorted((str(r.doc_id), str(r.text)) for r in kept.collect()) == sorted([
        ("2", "a b c d"), ("7", "other words"), ("None", "no id here"), ("8", "None")])
    assert simhash.keep_one_each(documents([])).count() == 0


def test_linked_groups_of_long_chains_and_stars(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:])) + [(500, i) for i in range(501, 600)] + [(700, 700)]
    found = {r.node: r.group for r in linked_groups(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(200)} | {i: 500 for i in range(500, 600)}
