"""Scalar rules on made-up values, including the awkward edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from searchscope import schemas
from searchscope.functions import text as X
from searchscope.functions import time as T
from searchscope.operators import accounts, catalog, history


def test_export_names_and_previous_month(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 11, 4),)], "d date")
    rows = df.select(T.export_folder_name(F.col("d")), T.export_file_stem(F.col("d")),
                     T.export_file_stem(F.col("d"), "full"), T.previous_month(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [("t1", "20240105", "20240105_full_load", 12),
                                        ("t11", "20241104", "20241104_full_load", 10)]


def test_timestamp_text_forms(spark):
    df = spark.createDataFrame([("2024-09-18 10:00:00",), ("2024-09-18T10:00:00.123",),
                                ("2024-09-18 10:00:00.123456",), ("not-a-time",)], "s string")
    parsed = [r[0] for r in df.select(T.parse_timestamp(F.col("s"))).collect()]
    assert parsed[:3] == [dt.datetime(2024, 9, 18, 10), dt.datetime(2024, 9, 18, 10, 0, 0, 123000),
                          dt.datetime(2024, 9, 18, 10, 0, 0, 123456)]
    assert parsed[3] is None
    text = spark.createDataFrame([(dt.datetime(2024, 9, 18, 10, 0, 0, 5000),)], "t timestamp_ntz")
    assert text.select(T.format_timestamp(F.col("t"))).first()[0] == "2024-09-18 10:00:00.005000"


def test_days_in_month(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 10),), (dt.date(2024, 9, 1),),
                                (dt.date(2024, 10, 31),)], "d date")
    assert [r[0] for r in df.select(T.days_in_month(F.col("d"))).collect()] == [29, 30, 31]


def test_signup_rules(spark):
    # Made-up signups: emails with a trailing newline, a no-break space, two '@'.
    rows = [(1, dt.datetime(2024, 9, 1), "a@b.co", "123456", "ann"),
            (2, dt.datetime(2024, 9, 1), "a@b.co\n", "123456", "bo"),
            (3, dt.datetime(2024, 9, 1), "a x@b.co", "123456", "cy"),
            (4, dt.datetime(2024, 9, 1), "a@@b.co", "123456", "di"),
            (5, dt.datetime(2024, 9, 1), "a@b", "123456", "ed"),
            (6, dt.datetime(2024, 9, 1), "a@b.co", "\U0001F600" * 5, "fay"),
            (7, dt.datetime(2024, 9, 1), "a@b.co", "\U0001F600" * 6, "gus"),
            (8, dt.datetime(2024, 9, 1), "", "123456", "hal"),
            (9, dt.datetime(2024, 9, 1), "a@b.co", "123456", None),
            (10, dt.datetime(2024, 9, 1), "a@b.co\u0085", "123456", "ivy"),
            (11, dt.datetime(2024, 9, 1), "a@b\u00a0c.co", "123456", "jo")]
    got = {r.request_id: r.reject_reason for r in accounts.validate_signups(
        spark.createDataFrame(rows, schemas.SIGNUPS)).collect()}
    assert got == {1: None, 2: "invalid_email", 3: "invalid_email", 4: "invalid_email",
                   5: "invalid_email", 6: "short_password", 7: None, 8: "missing_field",
                   9: "missing_field", 10: "invalid_email", 11: "invalid_email"}


def test_document_rules(spark):
    # Made-up documents, each breaking one rule (the last only has a blank keyword).
    base = ["d", "u", 1, None, "T", "movie", None, "k"]
    cases = {"missing_userId": {"userId": ""}, "missing_id": {"id": None},
             "missing_title": {"title": ""}, "missing_searchType": {"searchType": None},
             "bad_searchType": {"searchType": "Movie"}, "missing_keyword": {"keyword": ""},
             None: {"keyword": " "}}
    names = [f.name for f in schemas.SEARCH_DOCUMENT.fields]
    rows = []
    for i, change in enumerate(cases.values()):
        row = dict(zip(names, base), _id=f"d{i}")
        row.update(change)
        rows.append(tuple(row[n] for n in names))
    now = dt.datetime(2024, 11, 4)
    got = history.validate_searches(spark.createDataFrame(rows, schemas.SEARCH_DOCUMENT),
                                    now).collect()
    assert [r.reject_reason for r in got] == list(cases)
    assert {r.createdAt for r in got} == {now}


def test_catalog_display_rules(spark):
    # Made-up catalog rows: a 201-character synopsis, an impossible date, empty artwork.
    long_text = "x" * 201
    rows = [(1, "top_rated", "movie", None, 0, 10, "", "Named", "/p.jpg", None, "2002-06-12",
             None, True, long_text, dt.datetime(2024, 9, 1)),
            (1, "now_playing", "tv", None, 1, 11, "Title", None, None, "", "",
             "2010-13-40", None, "x" * 200, dt.datetime(2024, 9, 1))]
    df = spark.createDataFrame(rows, schemas.CATALOG_RESULTS)
    got = catalog.catalog_report(df).orderBy("position").collect()
    assert (got[0].display_title, got[0].year, got[0].long_date, got[0].rating,
            got[0].overview_short, got[0].list_label) == (
        "Named", "2002", "June 12, 2002", "18+", "x" * 200 + "...", "Top rated")
    assert (got[1].display_title, got[1].year, got[1].long_date, got[1].rating,
            len(got[1].overview_short), got[1].list_label) == (
        "Title", "2010", None, "PG-13", 200, "Now playing")
    assert catalog.with_artwork(df).count() == 1


def test_capitalise_and_normalise(spark):
    df = spark.createDataFrame([("tv",), ("Movie",), ("",), (None,), ("  Drama \t",)], "s string")
    got = df.select(X.capitalise_first(F.col("s")), X.normalise_keyword(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("Tv", "tv"), ("Movie", "movie"), ("", ""),
                                       (None, None), ("  Drama \t", "drama")]
