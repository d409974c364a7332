"""Sessions, month changes and failing queries on hand-worked rows."""

import datetime as dt

from searchscope.operators import catalog, months, sessions
from searchscope.schemas import (API_REQUESTS, CATEGORY_MAP_MONTHLY, CATALOG_RESULTS, SEARCH_LOG,
                                 USER_MAP_MONTHLY)


def at(text):
    return dt.datetime.fromisoformat(f"2024-{text}")


def log(spark, *rows):
    return spark.createDataFrame([(user, at(time), at(time), keyword, "tv")
                                  for user, time, keyword in rows], SEARCH_LOG)


def test_a_pause_of_exactly_thirty_minutes_continues_a_session(spark):
    rows = log(spark, ("u", "10-01 23:50:00.5", "a"), ("u", "10-02 00:20:00.5", None),
               ("u", "10-02 00:50:00.500001", "a"), ("u", "10-02 00:50:00.500001", "a"),
               ("u", "10-02 01:20:00", "b"), ("v", "10-02 00:00", "a"))
    found = sorted(tuple(r) for r in sessions.search_sessions(rows).collect())
    assert found == [
        ("u", at("10-01 23:50:00.5"), at("10-02 00:20:00.5"), 2, 1, 1800),
        ("u", at("10-02 00:50:00.500001"), at("10-02 01:20:00"), 2, 2, 1799),
        ("v", at("10-02 00:00"), at("10-02 00:00"), 1, 1, 0)]


def test_a_session_spans_many_slots_of_a_busy_user(spark):
    start = at("10-01 00:00")
    rows = [("u", start + dt.timedelta(minutes=7 * i), None, f"k{i % 5}", "tv")
            for i in range(3000)]
    (session,) = sessions.search_sessions(spark.createDataFrame(rows, SEARCH_LOG)).collect()
    assert (session.searches, session.keywords, session.seconds) == (3000, 5, 2999 * 420)


def test_month_changes_across_a_year_end(spark):
    rows = [("a", "11"), ("a", "12"), ("b", "11"), ("c", "12"), ("a", "2025-01"),
            ("b", "2025-01"), ("d", "2025-01")]
    stamped = [(u, dt.datetime.fromisoformat(f"{m if len(m) > 2 else '2024-' + m}-05"), None, "k",
                "tv") for u, m in rows]
    categories = spark.createDataFrame([("2024-12", "k", "Drama"), ("2024-12", "k", "Comedy")],
                                       CATEGORY_MAP_MONTHLY)
    users = spark.createDataFrame([("2025-01", "a", "n", 1, "f", "l", "Free", None)],
                                  USER_MAP_MONTHLY)
    found = {(r.userid, r.month): r for r in months.user_month_changes(
        spark.createDataFrame(stamped, SEARCH_LOG), categories, users).collect()}
    assert {key: r.status for key, r in found.items()} == {
        ("a", "2024-11"): "new", ("a", "2024-12"): "kept", ("a", "2025-01"): "kept",
        ("b", "2024-11"): "new", ("b", "2024-12"): "lost", ("b", "2025-01"): "back",
        ("c", "2024-12"): "new", ("c", "2025-01"): "lost", ("d", "2025-01"): "new"}
    last = found["a", "2025-01"]
    assert (last.category, last.prev_category, last.subscription_type) == (None, "Comedy", "Free")


def test_rewrites_follow_within_the_limit(spark):
    route = "/api/v1/search/tv"
    rows = [(1, "10-01 10:00", "u", " Bda "), (2, "10-01 10:30", "u", "good"),
            (3, "10-01 11:00", "u", "bda"), (4, "10-01 11:30:00.000001", "u", "fine"),
            (5, "10-01 10:00", "v", "BDA"), (6, "10-01 10:10", "v", "also good"),
            (7, "10-01 12:00", "v", "bad"), (8, "10-01 12:00", "v", "bda"),
            (9, "10-01 12:01", None, "bda"), (10, "10-01 12:02", None, "good"),
            (11, "10-01 13:00", "u", " ")]
    requests = spark.createDataFrame([(i, at(t), user, "GET", route, q, None)
                                      for i, t, user, q in rows], API_REQUESTS)
    hits = spark.createDataFrame(
        [(i, "search", "tv", None, 0, 1, *[None] * 9) for i in (2, 4, 6, 10)]
        + [(1, "popular", "tv", None, 0, 1, *[None] * 9)], CATALOG_RESULTS)
    found = sorted(tuple(r) for r in catalog.failing_queries(requests, hits).collect())
    # "also good" and "good" each followed once; the smaller text wins.
    assert found == [("tv", "bad", 1, 1, 1, None), ("tv", "bda", 5, 5, 2, "also good")]
