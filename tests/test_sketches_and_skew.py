"""Approximate aggregates, blocked pair counting and skew-safe operators against exact forms."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchscope import schemas
from searchscope.operators import accounts, classify, cooccurrence, ordering, sketches
from searchscope.plans import cursor, sketches as sketch_plans
from searchscope.sources import read_table
from tests.compare import assert_matches_sql, duckdb_connection


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_heavy_hitters_bounds(spark, root):
    log = read_table(spark, root, "search_log")
    counts = Counter(r.keyword for r in log.select("keyword").collect() if r.keyword is not None)
    n = sum(counts.values())
    # A coarse summary (k = 20 counters per task) exercises the reductions.
    for support, error in [(0.01, 0.001), (0.1, 0.05)]:
        got = {r.keyword: r.approx_searches
               for r in sketches.heavy_hitters(log.repartition(7), support, error).collect()}
        assert {k for k, c in counts.items() if c >= support * n} <= set(got)
        assert not {k for k, c in counts.items() if c < (support - error) * n} & set(got)
        assert all(abs(got[k] - counts[k]) <= error * n for k in got)


def test_approx_distinct_bounds(spark, root):
    con = duckdb_connection(root)
    exact = dict(con.execute("SELECT keyword, COUNT(DISTINCT userid) FROM search_log "
                             "WHERE keyword IS NOT NULL GROUP BY 1").fetchall())
    got = {r.keyword: r.approx_users
           for r in sketch_plans.approx_distinct_users_per_keyword(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(got[k] - exact[k]) <= max(0.15 * exact[k], 2) for k in exact)
    daily = dict(con.execute("SELECT CAST(createdat AS DATE), COUNT(DISTINCT userid) "
                             "FROM search_log WHERE createdat IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day: r.approx_users
           for r in sketch_plans.approx_daily_active_users(spark, root).collect()}
    assert set(got) == set(daily)
    assert all(abs(got[d] - daily[d]) <= max(0.05 * daily[d], 2) for d in daily)
    assert sum(abs(got[d] - daily[d]) <= 0.02 * daily[d] for d in daily) >= 0.95 * len(daily)


def test_co_search_small_blocks_and_chunks(spark, root):
    log = read_table(spark, root, "search_log")
    pairs = cooccurrence.co_searched_keywords(log, block_size=64, rows_per_group=2_000,
                                              min_groups=3)
    assert_matches_sql(pairs, root, sketch_plans.CO_SEARCHED_KEYWORDS_SQL)


def test_co_search_counts_a_user_once(spark):
    # Made-up searches: one user searches a and b together on two days.
    rows = [("u1", dt.datetime(2024, 9, d, 10), dt.datetime(2024, 9, d, 10), k, "movie")
            for d in (1, 2) for k in ("a", "b")] + [
        ("u2", dt.datetime(2024, 9, 1, 9), dt.datetime(2024, 9, 1, 9), k, "tv")
        for k in ("a", "b", "c", "c")]
    log = spark.createDataFrame(rows, schemas.SEARCH_LOG)
    got = {(r.keyword_a, r.keyword_b): (r.user_days, r.users)
           for r in cooccurrence.co_searched_keywords(log, block_size=1).collect()}
    assert got == {("a", "b"): (3, 2), ("a", "c"): (1, 1), ("b", "c"): (1, 1)}


@pytest.mark.parametrize("rows_per_group", [500_000, 10])
def test_co_search_counts_very_active_users_in_place(spark, rows_per_group):
    # Made-up searches: two users search 60 keywords every day, others two or three.
    days = {(f"u{u}", d): [f"k{(u * 7 + d * i) % 90}" for i in range(60 if u < 2 else 3)]
            for u in range(12) for d in range(1, 8)}
    log = spark.createDataFrame(
        [(u, dt.datetime(2024, 9, d), dt.datetime(2024, 9, d), k, "tv")
         for (u, d), keywords in days.items() for k in keywords], schemas.SEARCH_LOG)
    held = Counter((a, b, u) for (u, _), keywords in days.items()
                   for a in set(keywords) for b in set(keywords) if a < b)
    expected = Counter()
    for (a, b, _), n in held.items():
        expected[a, b] += n
    users = Counter((a, b) for a, b, _ in held)
    pairs = cooccurrence.co_searched_keywords(log, rows_per_group=rows_per_group, min_groups=4)
    assert {(r.keyword_a, r.keyword_b): (r.user_days, r.users) for r in pairs.collect()} == \
        {pair: (n, users[pair]) for pair, n in expected.items()}
    if rows_per_group > 10:  # counts of pairs are final where they are made
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan.split("== Initial")[0].split("FlatMap")[0]


def test_category_model_beats_majority(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    log, cats = read_table(spark, root, "search_log"), read_table(spark, root, "category_map")
    row = classify.held_out_accuracy(log, cats).first()
    assert row.scored > 50 and row.accuracy > row.baseline_accuracy
    predicted = classify.predict_categories(log, cats)
    mapped = cats.select("Most_Search").distinct()
    assert predicted.join(mapped, predicted.keyword == mapped.Most_Search).count() == 0
    assert predicted.where(F.col("category").isNull()).count() == 0


def test_newest_first_split_path(spark, root):
    log = read_table(spark, root, "search_log")
    numbered = ordering.number_newest_first(
        log, "userid", "createdat", [F.col("cassandra_timestamp").desc_nulls_last()],
        target_rows=40)
    assert_matches_sql(numbered, root, cursor.NEWEST_FIRST_SQL)


def _serial(signups, taken_emails, taken_names):
    out = {}
    emails, names = set(taken_emails), set(taken_names)
    for r in sorted(signups, key=lambda r: (r.requested_at, r.request_id)):
        if r.email in emails:
            out[r.request_id] = "email_taken"
        elif r.username in names:
            out[r.request_id] = "username_taken"
        else:
            out[r.request_id] = "admitted"
            emails.add(r.email)
            names.add(r.username)
    return out


def test_serial_admission_matches_one_at_a_time(spark, root):
    signups, accts = read_table(spark, root, "signups"), read_table(spark, root, "accounts")
    valid_ids = {r.request_id for r in accounts.validate_signups(signups)
                 .where(F.col("reject_reason").isNull()).collect()}
    rows = [r for r in signups.collect() if r.request_id in valid_ids]
    a = accts.collect()
    expected = _serial(rows, [x.email for x in a], [x.username for x in a])
    got = {r.request_id: r.decision
           for r in accounts.admit_signups_serial(signups, accts).collect()}
    assert got == expected


def test_serial_admission_resolves_chains(spark):
    # Made-up chain: 1 takes e1/n1; 2 wants e2/n1 (rejected, reserves nothing);
    # 3 wants e2/n2 and is admitted because 2 reserved nothing.
    t = dt.datetime(2024, 9, 1)
    rows = [(1, t, "a@x.io", "secret1", "n1"), (2, t + dt.timedelta(seconds=1), "b@x.io",
                                                "secret2", "n1"),
            (3, t + dt.timedelta(seconds=2), "b@x.io", "secret3", "n2")]
    signups = spark.createDataFrame(rows, schemas.SIGNUPS)
    accts = spark.createDataFrame([], schemas.ACCOUNTS)
    serial = {r.request_id: r.decision
              for r in accounts.admit_signups_serial(signups, accts).collect()}
    assert serial == {1: "admitted", 2: "username_taken", 3: "admitted"}
    # An account has 4's username and signup 1 its email: the email is what is refused.
    taken = spark.createDataFrame([("i", "n9", "z@x.io", "")], "_id string, username string, "
                                  "email string, image string")
    more = signups.union(spark.createDataFrame(
        [(4, t + dt.timedelta(seconds=4), "a@x.io", "secret4", "n9")], schemas.SIGNUPS))
    serial = {r.request_id: r.decision
              for r in accounts.admit_signups_serial(more, taken).collect()}
    assert serial[1] == "admitted" and serial[4] == "email_taken"
    batch = {r.request_id: r.decision for r in accounts.admit_signups(signups, accts).collect()}
    assert batch == {1: "admitted", 2: "username_taken", 3: "email_taken"}


def test_delete_history_split_path(spark, root):
    from searchscope.operators import history
    from searchscope.plans import history as history_plans
    df = history.delete_history(read_table(spark, root, "search_documents"),
                                read_table(spark, root, "api_requests"), target_rows=2)
    assert_matches_sql(df, root, history_plans.DELETE_HISTORY_SQL)


def test_filled_profile_changes_only_null_categories(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plain = profile_rows(spark, root, fill=False)
    filled = profile_rows(spark, root, fill=True)
    assert len(plain) == len(filled)
    kept = Counter(tuple(r) for r in plain if r.category is not None)
    assert not kept - Counter(tuple(r) for r in filled)
    assert sum(r.category is None for r in filled) < sum(r.category is None for r in plain)


def profile_rows(spark, root, fill):
    from searchscope.plans import profile as profile_plans
    from searchscope.plans import sketches as sketch_queries
    df = (sketch_queries.profile_with_predicted_categories(spark, root) if fill
          else profile_plans.user_profiles(spark, root))
    return df.collect()
