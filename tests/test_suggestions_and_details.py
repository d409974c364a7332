"""Search suggestions and the history of user details on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from searchscope import schemas
from searchscope.operators.months import details_history
from searchscope.operators.suggestions import search_suggestions


def test_suggestions_count_people_not_searches(spark):
    # Made-up searches: one busy user can't push a keyword.
    time = dt.datetime(2024, 10, 1)
    rows = [("busy", time, time, "Dune", "movie")] * 50 + [
        ("u1", time, time, " dark ", "movie"), ("u2", time, time, "DARK", "movie"),
        ("u3", time, time, "dark", "tv"), ("u4", time, time, "  ", "movie"),
        ("u5", time, time, None, "movie"), ("u6", time, time, "dark", None)]
    found = {(r.searchtype, r.typed, r.rank): (r.suggestion, r.users) for r in
             search_suggestions(spark.createDataFrame(rows, schemas.SEARCH_LOG)).collect()}
    assert found["movie", "d", 1] == ("dark", 2) and found["movie", "d", 2] == ("dune", 1)
    assert found["movie", "du", 1] == ("dune", 1) and found["tv", "dark", 1] == ("dark", 1)
    assert len(found) == 4 + 4 + 4


def test_details_that_come_back_start_a_new_row(spark):
    # Made-up versions across a year's end.
    months = ["2024-11", "2024-12", "2025-01", "2025-02"]
    rows = [("a", None, m) for m in (months[0], months[0], months[1], months[3])] + [
        ("a", 30, months[2]), ("b", 5, months[0]), ("b", 6, months[0])]
    found = sorted(map(tuple, details_history(spark.createDataFrame(
        rows, "userid string, age int, map_month string")).collect()), key=str)
    assert found == sorted([
        ("a", None, "2024-11", "2024-12", False), ("a", None, "2025-02", "2025-02", True),
        ("a", 30, "2025-01", "2025-01", False), ("b", 5, "2024-11", "2024-11", False),
        ("b", 6, "2024-11", "2024-11", False)], key=str)
    assert details_history(spark.createDataFrame(
        [], "userid string, age int, map_month string")).isEmpty()
