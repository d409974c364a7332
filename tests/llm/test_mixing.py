"""Source mix: shares, limits and repeatability."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchscope.llm import mixing


def test_share_out():
    assert mixing.share_out([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    assert mixing.share_out([10, 100, 0, 100], [5, 2, 9, 1], 3) == [30.0, 120.0, 0.0, 60.0]
    assert mixing.share_out([], [], 3) == []


def test_mix(documents):
    rows = [(i, "w " * (1 + i % 37), "en", f"s{i % 4}" if i % 9 else None) for i in range(3000)]
    rows += [(5000, "big " * 900, "en", "z tiny"), (5001, None, "en", "no words"),
             (7, "w " * 8, "en", "s3"), (None, "w w", None, "s1")]
    docs = documents(rows)
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    plan = mixing.plan_mix(sized).collect()
    assert len(plan) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = [(5, 2, 1)[i % 3] for i in range(len(names))]
    expected = mixing.share_out([sizes[n] for n in names], weights, 3)
    assert [targets[n] for n in names] == pytest.approx(expected)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for name in names:
        assert abs(taken[name] - targets[name]) <= (900 if name == "z tiny" else 80)
    again = mixing.plan_mix(sized).collect()
    assert Counter(plan) == Counter(again)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    words = mixed.groupBy("source").agg(F.sum(mixing.word_count("text"))).collect()
    for name, total in words:
        assert abs(total - targets[name]) <= (900 if name == "z tiny" else 80)


def test_empty_table(documents):
    assert mixing.mix(documents([])).count() == 0


def test_extra_columns_keep_their_values(documents):
    names = ["part", "shift", "each", "offset", "n", "first", "words"]
    rows = documents([(i, "w " * i, "en", f"s{i % 2}") for i in range(1, 40)]).select(
        "doc_id", "source", mixing.word_count("text").alias("size"),
        *[F.col("doc_id").alias(n) for n in names])
    plan = mixing.plan_mix(rows).collect()
    assert len(plan) == 39 and all(r[n] == r.doc_id for r in plan for n in names)
