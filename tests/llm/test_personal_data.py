"""Personal data spans against plain pattern matching.  All data in the texts is made up."""

import random
import re

import pytest

from searchscope.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip"
            else None, "card": 14 <= len(digits) <= 19 and luhn(digits),
            "phone": 10 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(pd_.KINDS)
                  for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m.group()))


PIECES = ["a.b@c.de", "@", "x_", ".com", "4111 1111 1111 1111", "4111111111111111", "-", " ", ".",
          "192.168.0.1", "300.1.2.3", "+1 (555) 010-9999", "+", "5", "0", "12", "é", "\U0001f600",
          "(at)", "\n", "token = \"", "call ", "(555) 010-9999"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    return [None, "", "a" * 100_000, "1" * 100_000, "1.2.3.4 " * 500, "a@b" + ".c" * 30_000,
            "7 " * 40_000, "+1" + " " * 50_000] + [
        "".join(pick.choices(PIECES, k=pick.randrange(1, 14))) for _ in range(1500)]


def test_base_spans(documents, texts):
    docs = documents(list(enumerate(texts)))
    model = pd_.fit(docs)
    for row in pd_.find(docs, model).select("text", "base_spans", "spans").collect():
        base = [tuple(s) for s in row.base_spans]
        assert base == plain_spans(row.text), row.text[:200]
        spans = [tuple(s) for s in row.spans]
        assert set(base) <= set(spans) and spans == sorted(spans)


def test_very_many_addresses_in_one_text(documents):
    """Made-up addresses, after a character that takes four bytes."""
    docs = documents([(1, "\U0001f600 " + "10.20.30.4 " * 100_000)])
    row = pd_.find(docs, pd_.fit(docs)).select("base_spans").first()
    assert [(s.start, s.end) for s in row.base_spans] == [
        (2 + 11 * i, 12 + 11 * i) for i in range(100_000)]


def test_classifier_rescues_what_strict_patterns_miss(documents):
    text = "Reach us: {p} 190.137.223.204 or pay by card {c} 77 today."
    rows = [(i, "Please call +1 (555) 010-%04d or write to user%d@mail.example.com about card "
                "4111 1111 1111 1111." % (i, i)) for i in range(200)]
    rows += [(1000 + i, f"token = \"{4111111111111112 + 9 * i}\" and more") for i in range(50)]
    rows.append((5000, text.format(p="+1 (555) 010-9999", c="4111111111111111")))
    docs = documents(rows)
    masked = {r.doc_id: r.text for r in pd_.mask(docs, pd_.fit(docs)).collect()}
    assert masked[5000] == "Reach us: <phone> <ip> or pay by card <card> 77 today."
    assert masked[7] == "Please call <phone> or write to <email> about card <card>."
    assert masked[1000] == rows[200][1]  # a number that fails the check digit stays


def test_clean_and_empty(documents):
    docs = documents([(1, None), (2, ""), (3, "No data, 12 words."), (3, "No data, 12 words.")])
    masked = pd_.mask(docs, pd_.fit(docs))
    assert masked.columns == docs.columns
    assert sorted(map(str, masked.collect())) == sorted(map(str, docs.collect()))
    assert pd_.mask(documents([]), pd_.fit(documents([]))).count() == 0
