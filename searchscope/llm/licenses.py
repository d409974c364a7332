"""License scan of whole texts, inside the JVM.

Each license is known by a key phrase, which a text must hold word for word, and by a notice that
usually surrounds it.  One pass over all texts counts in how many of them each license word stands.
The scan then looks only for the two rarest words of each key phrase: every place of a word tells
where its phrase would start, and where both words agree on the start, the whole phrase is
compared.  How much of the notice stands around it, weighted by rarity, is the match's score.

Words are runs of digits, ASCII letters in either case and all characters beyond ASCII.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The only character beyond ASCII whose lower-case form is an ASCII letter.
KELVIN_SIGN = "\u212a"


class License(NamedTuple):
    label: str
    key: str
    notice: str


LICENSES = (
    License("gpl", "gnu general public license",
            "licensed under the gnu general public license version"),
    License("apache", "apache license", "licensed under the apache license version 2 0"),
    License("cc-by", "cc by", "licensed under cc by 4 0"),
    License("mit", "mit license", "released under the mit license"),
    License("lgpl", "gnu lesser general public license",
            "licensed under the gnu lesser general public license version"),
    License("agpl", "gnu affero general public license",
            "licensed under the gnu affero general public license version"),
    License("mpl", "mozilla public license",
            "subject to the terms of the mozilla public license v 2 0"),
    License("epl", "eclipse public license",
            "made available under the terms of the eclipse public license 2 0"),
    License("bsd", "bsd license", "released under the bsd license"),
    License("isc", "isc license", "released under the isc license"),
    License("cc-by", "creative commons attribution",
            "licensed under a creative commons attribution 4 0 international license"),
    License("mit", "permission is hereby granted free of charge to any person obtaining a copy",
            "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"),
    License("bsd", "redistribution and use in source and binary forms",
            "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
)


def word_list(text: Column) -> Column:
    """The words of a text in lower case; none for null."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN_SIGN), F.lit("ß"))
    return F.array_remove(F.split(F.lower(plain), SEPARATORS), "")


def rarity(docs: DataFrame, licenses: tuple[License, ...] = LICENSES) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all texts."""
    known = sorted({w for x in licenses for w in f"{x.key} {x.notice}".split()})
    found = F.array_intersect(word_list(F.col("text")), F.array(*map(F.lit, known)))
    # One row per notice word and one, null, for the number of texts.
    rows = (docs.select(F.explode(F.array_append(found, F.lit(None).cast("string"))).alias("w"))
            .groupBy("w").count().collect())
    count = {r["w"]: r["count"] for r in rows}
    return {w: math.log1p((1 + count.get(None, 0)) / (1 + count.get(w, 0))) for w in known}


def _matches(license: License, idf: dict[str, float]) -> Column:
    """Places of one license's key phrase, from the columns _words and _hits."""
    key, notice = license.key.split(), license.notice.split()
    lead = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
    rarest = sorted(range(len(key)), key=lambda i: -idf[key[i]])[:2]

    def starts_by(i: int) -> Column:
        places = F.filter("_hits", lambda hit: hit["word"] == key[i])
        return F.transform(places, lambda hit: hit["at"] - i)

    starts = [starts_by(i) for i in rarest]
    agreed = F.array_intersect(*starts) if len(starts) > 1 else starts[0]
    words, total = F.col("_words"), sum(idf[w] for w in notice)

    def score(start: Column) -> Column:
        found = [F.when(F.get(words, start + (i - lead)) == w, idf[w]).otherwise(0.0)
                 for i, w in enumerate(notice)]
        return F.least(sum(found[1:], found[0]) / total, F.lit(1.0))

    whole = F.filter(agreed, lambda s: (s >= 0) & (
        F.slice(words, F.greatest(s, F.lit(0)) + 1, len(key)) == F.array(*map(F.lit, key))))
    return F.transform(whole, lambda s: F.struct(
        F.lit(license.label).alias("label"), F.lit(license.key).alias("phrase"),
        s.alias("word"), score(s).alias("score")))


def scan(docs: DataFrame, idf: dict[str, float],
         licenses: tuple[License, ...] = LICENSES) -> DataFrame:
    """Add n_words and licenses: every match as (label, phrase, word, score).

    ``word`` is the index of the phrase's first word; ``score`` lies between 0 and 1.  Null and
    empty texts have no words and no matches.  Rows, repeated ones too, and other columns stay as
    they are; columns named like the output are replaced.
    """
    anchors = sorted({w for x in licenses
                      for w in sorted(x.key.split(), key=lambda w: -idf[w])[:2]})
    words = F.col("_words")
    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: h["word"].isin(anchors))
    none = F.array().cast("array<struct<word:string,at:int>>")
    found = F.concat(*[_matches(x, idf) for x in licenses])
    return (docs.withColumn("_words", word_list(F.col("text")))
            .withColumn("_hits", F.when(
                F.arrays_overlap(words, F.array(*map(F.lit, anchors))), hits).otherwise(none))
            .withColumns({"n_words": F.size("_words").cast("long"),
                          "licenses": F.when(F.size("_hits") > 1, found).otherwise(
                              F.array().cast("array<struct<label:string,phrase:string,word:int,"
                                             "score:double>>"))})
            .drop("_words", "_hits"))
