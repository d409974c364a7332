"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchscope.operators import activity, cooccurrence, ordering, profile
from searchscope.sources import read_table


@pytest.fixture(scope="module")
def tables(spark, odd):
    return {n: read_table(spark, odd, n)
            for n in ("search_log", "category_map", "user_map", "region_map")}


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 13])
def test_profile_independent_of_partitioning(spark, tables, parts):
    base = profile.user_profiles(*tables.values())
    log = tables["search_log"].repartition(parts, "keyword")
    moved = profile.user_profiles(log, tables["category_map"], tables["user_map"],
                                  tables["region_map"])
    assert _rows(moved) == _rows(base)


@pytest.mark.parametrize("parts", [1, 13])
def test_numbering_and_pairs_independent_of_partitioning(spark, tables, parts):
    log = tables["search_log"]
    tiebreak = [F.col("cassandra_timestamp").desc_nulls_last()]
    cols = ["userid", "createdat", "cassandra_timestamp", "position"]
    base = ordering.number_newest_first(log, "userid", "createdat", tiebreak).select(*cols)
    moved = ordering.number_newest_first(log.repartition(parts), "userid", "createdat",
                                         tiebreak, target_rows=300).select(*cols)
    assert _rows(moved) == _rows(base)
    assert _rows(cooccurrence.co_searched_keywords(log.repartition(parts), block_size=128)) == \
        _rows(cooccurrence.co_searched_keywords(log))
    assert _rows(activity.daily_active_users(log.repartition(parts))) == _rows(
        activity.daily_active_users(log))


@pytest.mark.parametrize("query", ["search_counts", "monthly_profiles"])
def test_a_larger_log_is_grouped_in_more_parts(spark, sf001, monkeypatch, query):
    """So that a task's memory does not grow with the log."""
    def parts():
        names = ["search_log"] + ["category_map", "user_map", "region_map"] * (query != "search_counts")
        plan = getattr(profile, query)(*(read_table(spark, sf001, n) for n in names))
        text = plan._jdf.queryExecution().optimizedPlan().toString()
        return [int(n) for n in re.findall(r"RepartitionByExpression .*, (\d+)", text)]

    few = parts()
    monkeypatch.setattr(profile, "PART_BYTES", 20_000)
    assert len(few) == 2 and all(a < b <= profile.MOST_PARTS for a, b in zip(few, parts()))
