"""Queries whose output is defined by purpose: late rows and the file inventory."""

from __future__ import annotations

import datetime as dt
import os

from searchscope import schemas
from searchscope.operators import cursor
from searchscope.session import work_dir
from searchscope.sources.files import file_inventory


def t(day, hour=0):
    return dt.datetime(2024, 10, day, hour)


def test_late_rows_are_those_ingested_after_their_window_ran(spark):
    # Made-up export history: runs recorded marks on 2 and 5 October.
    marks = spark.createDataFrame([(1002, t(2), 10), (1002, t(5), 7), (1002, None, 0),
                                   (1001, t(9), 3)], schemas.ETL_CHECKPOINTS)
    rows = [
        ("on-time", t(1), t(1, 1), "k", "tv"),   # window 1, present when it ran
        ("late", t(1, 5), t(4), "k", "tv"),      # window 1, ingested after window 2 began
        ("next", t(3), t(3), "k", "tv"),         # first row after mark 1: bounds run 1
        ("edge", t(5), t(5), "k", "tv"),         # exactly at mark 2, on time
        ("late2", t(4), t(7), "k", "tv"),        # window 2, ingested after the row below
        ("after", t(6), t(6), "k", "tv"),        # after the last mark: pending
    ]
    log = spark.createDataFrame(rows, schemas.SEARCH_LOG)
    got = {r.userid: (r.covering_mark, r.run_horizon)
           for r in cursor.late_rows(log, marks, 1002).collect()}
    assert got == {"late": (t(2), t(3)), "late2": (t(5), t(6))}


def test_late_rows_without_marks_is_empty(spark):
    marks = spark.createDataFrame([(1002, None, 0)], schemas.ETL_CHECKPOINTS)
    log = spark.createDataFrame([("u", t(1), t(2), "k", "tv")], schemas.SEARCH_LOG)
    assert cursor.late_rows(log, marks, 1002).count() == 0


def test_file_inventory_lists_every_object(spark):
    base = work_dir(spark, "t-inventory").replace("file:", "")
    sizes = {"a/x.csv": 3, "a/y.csv": 5, "b/c/z.txt": 7}
    for name, size in sizes.items():
        os.makedirs(os.path.dirname(os.path.join(base, name)), exist_ok=True)
        with open(os.path.join(base, name), "wb") as fh:
            fh.write(b"x" * size)
    got = {r.path.split(base, 1)[1].lstrip("/"): r.bytes for r in file_inventory(spark, base)
           .collect()}
    assert got == sizes
    only_csv = file_inventory(spark, base, ".csv").count()
    assert only_csv == 2


def test_late_rows_by_run_counts_each_window(spark):
    # Made-up history: two export runs and three late rows, two of them in run 2.
    marks = spark.createDataFrame([(1002, t(2), 10), (1002, t(5), 7)], schemas.ETL_CHECKPOINTS)
    rows = [("a", t(1), t(4), "k", "tv"), ("b", t(3), t(3), "k", "tv"),
            ("c", t(4), t(8), "k", "tv"), ("c", t(4, 5), t(9), "k", "tv"),
            ("d", t(6), t(6), "k", "tv")]
    log = spark.createDataFrame(rows, schemas.SEARCH_LOG)
    got = {r.covering_mark: (r.skipped_rows, r.skipped_users)
           for r in cursor.late_rows_by_run(log, marks, 1002).collect()}
    assert got == {t(2): (1, 1), t(5): (2, 1)}
