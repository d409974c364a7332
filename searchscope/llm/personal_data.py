"""Find and mask personal data by weak supervision, with Spark's own functions only.

Four kinds are looked for: email, ip, card and phone.  Each has a strict pattern whose matches
always count.  Looser patterns propose further spans that the strict ones miss, such as a phone
number that runs on into an address, or an email written with ``(at)``.  Labelling functions
vote on every span: its form, gazetteers of issuers, calling codes and domains, and the words
before it.  Expectation-maximisation estimates how reliable each voter is from their agreement
over all documents, and the resulting probabilities train a span classifier on features of the
spans, which decides on the proposed ones.

Votes and features take few values, so the corpus is summed up in a small table of their
combinations; only that table reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns.  A run of characters is entered at its start only (or where the match before
#: it ended), and repeated parts never give characters back, so long runs take linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms that propose spans.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)++",
    "phone": r"(?:\+[0-9]{1,3}[\x20.-]?)?\([0-9]{3}\)[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{14,19}|(?:[0-9]{4}[\x20-]){3}[0-9]{4})(?![0-9])",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: First digits of card issuers, calling codes of one and two digits' length, common domains.
ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[0-9]|6)"
CALLING_CODES = r"^\+(?:1|7|2[07]|3[0-46-9]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
DOMAINS = r"(?i)[.\x20)\]](?:com|org|net|edu|gov|info|io|co|de|fr|es|uk|eu)$"
#: Words right before a span that speak for and against personal data.
CUES = r"(?i)\b(?:call|phone|tel|mobile|fax|card|visa|paid|e?mail|contact|write|reach|from|ip)\W{0,3}$"
DOUBTS = r"(?i)\b(?:token|key|hash|id|isbn|version|order|item|sku|build)\W{0,4}$"
CONTEXT = 24
#: Characters of the pieces in which a span's surroundings are looked up.
PIECE = 1024
ROUNDS = 30

SPAN = "array<struct<start: int, end: int, value: string>>"


@dataclass
class SpanClassifier:
    """Weight of each feature and the base log-odds of each kind."""

    weights: dict[str, float]
    reliabilities: dict[str, float]


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used in lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their places, counted in characters, end exclusive.

    Places are running sums over the matches and the gaps before them.  They are taken within
    blocks of about the square root of all matches, and then over the blocks, so that texts with
    very many matches don't copy one growing list for each of them.
    """
    none = F.array().cast(SPAN)

    def placed(block: Column) -> Column:
        return F.aggregate(
            block, F.struct(F.lit(0).alias("at"), none.alias("spans")),
            lambda done, m: F.struct(
                (done["at"] + m["gap"] + F.length(m["value"])).alias("at"),
                F.concat(done["spans"], F.array(F.struct(
                    (done["at"] + m["gap"]).alias("start"),
                    (done["at"] + m["gap"] + F.length(m["value"])).alias("end"),
                    m["value"].alias("value")))).alias("spans")))

    def in_blocks(all_: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(all_))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(all_), width),
                           lambda first: placed(F.slice(all_, first, width)))

    def joined(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda sums, block: F.concat(
            sums, F.array(F.element_at(sums, -1) + block["at"])))
        return bound(starts, lambda sums: F.flatten(F.transform(blocks, lambda block, i: (
            F.transform(block["spans"], lambda s: F.struct(
                (s["start"] + F.get(sums, i)).alias("start"),
                (s["end"] + F.get(sums, i)).alias("end"), s["value"].alias("value")))))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = bound(found, lambda values: F.zip_with(
        F.slice(F.split(text, pattern, -1), 1, F.size(values)), values,
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))))
    return F.when(text.rlike(pattern), bound(bound(sized, in_blocks), joined)).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether a number's check digit is right: from the right, every other digit counts
    double, less nine if above nine."""
    number = F.reverse(digits(value))
    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda sum_, i: sum_ + (
        F.substring(number, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        - F.when((i % 2 == 0) & (F.substring(number, i, F.lit(1)) >= "5"), 9).otherwise(0)))
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """What a strict match must meet beside its pattern."""
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return passes_luhn(value)
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def _valid(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: is_valid(kind, s["value"]))


def _one_kind(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"),
        s["value"].alias("value")))


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add _base and _proposed, arrays of (start, kind, end, value, before, after)."""
    docs = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    # Cheap signs of each kind spare most texts the patterns.
    signs = {"email": "@", "phone": "+"}
    number = F.col("_text").rlike("[0-9]")

    def found(kind: str, pattern: str, sign: Column) -> Column:
        return F.when(sign, matches(F.col("_text"), pattern)).otherwise(F.array().cast(SPAN))

    strict = {f"_{k}": found(k, p, F.col("_text").contains(signs[k]) if k in signs else number)
              for k, p in STRICT.items()}
    loose = {f"_loose_{k}": found(k, p, F.lit(True) if k == "email" else number)
             for k, p in LOOSE.items()}
    docs = docs.withColumns(strict | loose)
    base = F.array_sort(F.concat(*[_one_kind(k, _valid(k, F.col(f"_{k}"))) for k in STRICT]))
    proposed = F.concat(*[_one_kind(k, F.col(f"_loose_{k}")) for k in LOOSE])
    docs = docs.withColumns({"_base": base, "_proposed": proposed}).drop(*strict, *loose)
    free = F.filter("_proposed", lambda p: ~F.exists("_base", lambda b: (
        b["start"] < p["end"]) & (p["start"] < b["end"])))

    def in_context(spans: Column) -> Column:
        # Looked up in pieces of the text, since a place in a long text is found by counting.
        def around(pieces: Column) -> Column:
            def cut(at: Column, length: Column) -> Column:
                piece = F.floor(at / PIECE).cast("int")
                return F.substring(F.concat(F.get(pieces, piece), F.coalesce(
                    F.get(pieces, piece + 1), F.lit(""))), at % PIECE + 1, length)

            return F.transform(spans, lambda s: s.withField("before", cut(
                F.greatest(s["start"] - CONTEXT, F.lit(0)), F.least(s["start"], F.lit(CONTEXT)))
            ).withField("after", F.coalesce(cut(s["end"], F.lit(1)), F.lit(""))))

        pieces = F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
        return bound(F.when(F.size(spans) > 0, pieces), around)

    return docs.withColumns({"_base": in_context(F.col("_base")), "_proposed": in_context(free)})


def _by_kind(kind: Column, **choices: Column) -> Column:
    return reduce(lambda rest, k: F.when(kind == KINDS.index(k), choices[k]).otherwise(rest),
                  choices, F.lit(None))


def votes(span: Column) -> dict[str, Column]:
    """What each labelling function says: 1 personal, 0 not, null no opinion."""
    kind, value = span["kind"], span["value"]

    def yes_no(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    return {
        "form": _by_kind(kind, email=yes_no(value.rlike("[A-Za-z]{2,}$")),
                         ip=yes_no(~value.rlike(r"(?:^|\.)0[0-9]")), card=yes_no(passes_luhn(value)),
                         phone=F.when(value.startswith("+"), 1)),
        "gazetteer": _by_kind(kind, email=F.when(value.rlike(DOMAINS), 1),
                              ip=yes_no(~value.rlike(r"^(?:0|127|255)\.")),
                              card=yes_no(value.rlike(ISSUERS)),
                              phone=F.when(value.rlike(CALLING_CODES), 1)),
        "context": F.when(span["before"].rlike(DOUBTS), 0).when(span["before"].rlike(CUES), 1),
        "edges": yes_no(~span["before"].rlike("[\\p{L}\\p{N}\"=]$")
                        & ~span["after"].rlike("[\\p{L}\\p{N}\"]")),
    }


def features(span: Column) -> Column:
    """Names of the span's features, each with its kind."""
    kind, value = span["kind"].cast("string"), span["value"]
    shape = F.when(value.rlike("[()]"), "brackets").when(value.rlike("[\x20-]"), "groups"
                                                         ).otherwise("plain")
    check = F.when(span["kind"] == KINDS.index("card"), passes_luhn(value)).otherwise(
        value.rlike("^[+A-Za-z0-9]"))
    return F.array(F.concat(kind, F.lit(" shape "), shape),
                   F.concat(kind, F.lit(" check "), check.cast("string")),
                   F.concat(kind, F.lit(" digits "), F.least(F.length(digits(value)), F.lit(20)
                                                             ).cast("string")),
                   F.concat(F.lit("joined "), span["before"].rlike("[\\p{L}\\p{N}\"=]$")
                            .cast("string")))


def fit(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Estimate the voters' reliabilities and train the classifier on all spans of the table."""
    spans = with_spans(docs.select(F.col(text).alias("text"))).select(
        F.explode(F.concat("_base", "_proposed")).alias("span"))
    voters = votes(F.col("span"))
    table = spans.groupBy(*[v.alias(n) for n, v in voters.items()],
                          features(F.col("span")).alias("features")).count().collect()
    # Two-class model with independent voters; the majority's view is the first guess.
    belief = []
    for row in table:
        said = [row[n] for n in voters if row[n] is not None]
        belief.append((sum(said) + 1) / (len(said) + 2))
    chance: dict = {}
    for _ in range(ROUNDS):
        share = (sum(b * r["count"] for b, r in zip(belief, table)) + 1) / (
            sum(r["count"] for r in table) + 2)
        for name in voters:
            for side in (0, 1):
                mass = [(r["count"] * (b if side else 1 - b), r[name])
                        for b, r in zip(belief, table) if r[name] is not None]
                # A voter starts as right in four of five cases, with the weight of five spans.
                right = sum(m for m, said in mass if said == side) + 4
                chance[name, side] = right / (sum(m for m, _ in mass) + 5)
        for i, row in enumerate(table):
            odds = log(share / (1 - share))
            for name in voters:
                if row[name] is not None:
                    right, wrong = chance[name, row[name]], 1 - chance[name, 1 - row[name]]
                    odds += log(right / wrong) * (1 if row[name] else -1)
            belief[i] = 1 / (1 + exp(-max(-50.0, min(50.0, odds))))
    weights = train(table, belief)
    return SpanClassifier(weights, {n: (chance[n, 0] + chance[n, 1]) / 2 for n in voters
                                    } if table else {})


def train(table: list, belief: list[float]) -> dict[str, float]:
    """Logistic regression on features, fitted to the beliefs by weighted gradient steps."""
    weights: dict[str, float] = {"": 0.0}
    total = sum(r["count"] for r in table)
    for _ in range(300 if table else 0):
        slope: dict[str, float] = {}
        for row, b in zip(table, belief):
            names = ["", *row["features"]]
            odds = sum(weights.get(n, 0.0) for n in names)
            miss = (b - 1 / (1 + exp(-max(-50.0, min(50.0, odds))))) * row["count"] / total
            for n in names:
                slope[n] = slope.get(n, 0.0) + miss
        for n, s in slope.items():
            weights[n] = weights.get(n, 0.0) + 2.0 * s
    return weights


def find(docs: DataFrame, classifier: SpanClassifier, text: str = "text") -> DataFrame:
    """Add base_spans and spans, arrays of (start, kind, end) by start and then kind; kind is a
    place in KINDS.  Columns of these names are replaced.

    Null and empty texts have no spans.  All base spans are among the spans.
    """
    weight = F.create_map(*[F.lit(x) for item in classifier.weights.items() for x in item])

    def is_personal(span: Column) -> Column:
        return F.aggregate(features(span), F.lit(classifier.weights[""]), lambda sum_, name:
                           sum_ + F.coalesce(weight[name], F.lit(0.0))) > 0

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))

    found = with_spans(docs, text)
    return found.withColumns({
        "base_spans": places(F.col("_base")),
        "spans": F.array_sort(F.concat(places(F.col("_base")),
                                       places(F.filter("_proposed", is_personal))))
    }).drop("_text", "_base", "_proposed")


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """A text with each span replaced by its kind, such as ``<email>``; overlapping spans are
    replaced as one."""
    names = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        part = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                        F.lit("<"), F.get(names, span["kind"]), F.lit(">"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["parts"], F.array(part)))
                        .otherwise(done["parts"]).alias("parts"))

    filled = F.aggregate(spans, start, replace, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, filled).otherwise(text)


def mask(docs: DataFrame, classifier: SpanClassifier, text: str = "text") -> DataFrame:
    """The documents with their personal data masked; a null text stays null."""
    found = find(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), classifier)
    return found.select("row.*", masked(F.col("text"), F.col("spans")).alias("_masked")
                        ).withColumn(text, F.col("_masked")).select(docs.columns)
