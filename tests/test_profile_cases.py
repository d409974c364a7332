"""Hand-built cases for the profile: boundaries, ties, nulls and join misses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchscope import schemas
from searchscope.functions import time as T
from searchscope.operators import profile


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def inputs(spark):
    # Invented users and keywords; 7 and 8 September 2024 are a weekend.
    log = spark.createDataFrame([
        ("u1", ts("2024-09-02 05:59:59.999"), ts("2024-09-02 00:00:00"), "alpha", "movie"),
        ("u1", ts("2024-09-02 06:00:00"), ts("2024-09-02 00:00:01"), "alpha", "movie"),
        ("u1", ts("2024-09-03 12:00:00"), ts("2024-09-03 00:00:00"), "alpha", "movie"),
        ("u1", ts("2024-09-07 18:00:00"), ts("2024-09-07 00:00:00"), "beta", "tv"),
        ("u1", ts("2024-09-08 23:59:59.999999"), ts("2024-09-08 00:00:00"), "beta", "tv"),
        ("u2", ts("2024-09-04 11:59:59"), ts("2024-09-04 00:00:00"), "gamma", "person"),
        ("u2", ts("2024-09-04 17:59:59"), ts("2024-09-04 00:00:01"), "delta", "movie"),
        ("u3", ts("2024-09-05 00:00:00"), ts("2024-09-05 00:00:00"), "alpha", "movie"),
        ("u4", ts("2024-09-06 09:00:00"), ts("2024-09-06 00:00:00"), "alpha", "movie"),
        ("u5", None, ts("2024-09-06 00:00:00"), "alpha", "movie"),
    ], schemas.SEARCH_LOG)
    cats = spark.createDataFrame([("alpha", "Drama"), ("beta", "Comedy"), ("beta", "Comedy"),
                                  ("gamma", "Actor")], schemas.CATEGORY_MAP)
    users = spark.createDataFrame([
        ("u1", "Ann", 30, "F", "Northport", "Free", "2024-01-02 "),
        ("u2", "Bo", 40, "M", "Northport", "Basic", None),
        ("u4", "Cy", 50, "M", "Nowhere", "Premium", "2024-02-03"),
        ("u5", "Di", None, None, "Northport", "Free", "not a date"),
    ], schemas.USER_MAP)
    regions = spark.createDataFrame([("Northport", "North", "UTC (UTC+0)")], schemas.REGION_MAP)
    return log, cats, users, regions


def test_context_grain(inputs):
    rows = {r.userid: r for r in profile.user_profiles(*inputs).collect()}
    assert set(rows) == {"u1", "u2", "u5"}
    u1, u2, u5 = rows["u1"], rows["u2"], rows["u5"]
    assert (u1.Most_Search, u1.Number_Active_Date, u1.Activeness, u1.month, u1.is_weekend,
            u1.time_period, u1.TotalSearch, u1.category) == (
        "beta", 4, "13.33", 9, True, "Evening", 2, "Comedy")
    assert (u2.Most_Search, u2.Activeness, u2.is_weekend, u2.time_period, u2.category) == (
        "delta", "3.33", False, "Afternoon", None)
    assert (u5.Most_Search, u5.Number_Active_Date, u5.Activeness, u5.month, u5.is_weekend,
            u5.time_period, u5.category, u5.registration_date) == (
        "alpha", 0, "0.00", None, False, "Evening", "Drama", None)
    assert u1.registration_date == dt.date(2024, 1, 2)


def test_keyword_grain(inputs):
    rows = {r.userid: r for r in profile.user_profiles(*inputs, grain="keyword").collect()}
    assert (rows["u1"].Most_Search, rows["u1"].TotalSearch, rows["u1"].category) == (
        "alpha", 3, "Drama")
    assert "is_weekend" not in profile.user_profiles(*inputs, grain="keyword").columns


def test_time_buckets_and_no_cap(spark):
    df = spark.createDataFrame([(ts("2024-09-01 05:59:59"),), (ts("2024-09-01 06:00:00"),),
                                (ts("2024-09-01 17:59:59.999999"),), (ts("2024-09-01 18:00:00"),),
                                (None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(T.time_period(F.col("t"))).collect()]
    assert got == ["Night", "Morning", "Afternoon", "Evening", "Evening"]
    scores = spark.createDataFrame([(31,), (0,), (1,)], "d long").select(
        T.activeness(F.col("d"))).collect()
    assert [r[0] for r in scores] == ["103.33", "0.00", "3.33"]


def test_one_scan_and_partial_limit(inputs):
    plan = profile.user_profiles(*inputs)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def _ranked(k):
    return lambda log, *maps: profile.rank_searches(profile.search_counts(log), k=k)


@pytest.mark.parametrize("query", [
    _ranked(None), _ranked(3), lambda log, *maps: profile.search_counts(log),
    profile.user_profiles, lambda *tables: profile.preview(profile.user_profiles(*tables)),
    lambda *tables: profile.user_profiles(*tables, grain="keyword"),
    lambda *tables: profile.user_profiles(*tables, normalise=True), profile.monthly_profiles,
], ids=["ranked", "top", "counts", "profiles", "preview", "keywords", "normalised", "monthly"])
def test_days_are_counted_apart_from_the_searches_of_a_user(inputs, query):
    """A window over all searches of a very active user would fill the memory of one task."""
    assert "collect_set" not in query(*inputs)._jdf.queryExecution().executedPlan().toString()
