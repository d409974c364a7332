"""Batch jobs: cursor protocol properties, exact CSV round trips and publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from searchscope import schemas
from searchscope.functions.time import wall_clock
from searchscope.jobs import archive, export
from searchscope.jobs.profile import (read_profiles, run_profile_job, write_dimensions,
                                      write_profiles)
from searchscope.jobs.publish import publish_profiles
from searchscope.jobs.store import CheckpointStore, plan_batch
from searchscope.operators import accounts, history, profile
from searchscope.operators.cursor import rows_between
from searchscope.session import work_dir
from searchscope.sinks.files import write_csv
from searchscope.sources import read_table

ARCHIVE_COLS = ["userid", "createdat", "keyword", "searchtype"]


@pytest.fixture(scope="module")
def log(spark, sf001):
    return read_table(spark, sf001, "search_log")


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_incremental_runs_add_up_to_full_load(spark, log):
    base = work_dir(spark, "t-archive")
    store = CheckpointStore(spark, f"{base}/ckpt")
    middle = dt.datetime(2024, 10, 1)
    early = log.where(F.col("createdat") <= wall_clock(middle))
    assert archive.archive_incremental(spark, early, store, f"{base}/a") is not None
    assert store.mark(1001) == early.agg(F.max("createdat")).first()[0]
    assert archive.archive_incremental(spark, log, store, f"{base}/a") is not None
    # A rerun with nothing new writes and records nothing.
    assert archive.archive_incremental(spark, log, store, f"{base}/a") is None
    assert store.commits(1001).count() == 2
    got = archive.read_archive(spark, f"{base}/a")
    assert _sorted(got, ARCHIVE_COLS) == _sorted(log, ARCHIVE_COLS)
    counts = {r.id: r for r in store.rows().collect()}
    assert counts[1001].num_records_processed in (early.count(), log.count() - early.count())


def test_rerun_after_write_before_commit(spark, log):
    base = work_dir(spark, "t-crash")
    store = CheckpointStore(spark, f"{base}/ckpt")
    archive.write_next_batch(spark, log, store, f"{base}/a")
    assert store.mark(1001) is None
    archive.archive_incremental(spark, log, store, f"{base}/a")
    assert store.commits(1001).count() == 1
    assert _sorted(archive.read_archive(spark, f"{base}/a"), ARCHIVE_COLS) == _sorted(
        log, ARCHIVE_COLS)


def test_rerun_after_half_a_write(spark, log):
    base = work_dir(spark, "t-half")
    store = CheckpointStore(spark, f"{base}/ckpt")
    early = log.where(F.col("createdat") <= wall_clock(dt.datetime(2024, 9, 20)))
    archive.archive_incremental(spark, early, store, f"{base}/a")
    batch = plan_batch(store, log, 1001)
    rows = rows_between(log, batch.lower, batch.upper)
    # A writer that stopped after some of its files.
    archive._write_partitioned(rows.where(F.hash("userid") % 2 == 0),
                               f"{base}/a/batch={batch.batch_id}")
    archive.archive_incremental(spark, log, store, f"{base}/a")
    got = archive.read_archive(spark, f"{base}/a")
    assert _sorted(got, ARCHIVE_COLS) == _sorted(log, ARCHIVE_COLS)
    plain = spark.read.parquet(f"{base}/a")
    assert _sorted(plain, got.columns) == _sorted(got, got.columns)
    assert store.commits(1001).count() == 2


def test_archive_prunes_date_folders(spark, log):
    base = work_dir(spark, "t-prune")
    store = CheckpointStore(spark, f"{base}/ckpt")
    archive.archive_incremental(spark, log, store, f"{base}/a")
    window = archive.archive_window(spark, f"{base}/a", dt.datetime(2024, 9, 10),
                                    dt.datetime(2024, 9, 12))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    expected = log.where((F.col("createdat") >= wall_clock(dt.datetime(2024, 9, 10)))
                         & (F.col("createdat") < wall_clock(dt.datetime(2024, 9, 12))))
    assert window.count() == expected.count()


def test_export_round_trip_is_exact(spark):
    # Made-up rows with awkward text: spaces, quotes, line breaks, accents, empty and null.
    rows = [("u1", dt.datetime(2024, 11, 1, 1, 2, 3, 4000), dt.datetime(2024, 11, 1, 1, 2, 4),
             ' lead and trail ', "movie"),
            ("u2", dt.datetime(2024, 11, 1, 5), dt.datetime(2024, 11, 1, 5),
             'say "hi",\nthen\r\nleave', "tv"),
            ("u3", dt.datetime(2024, 11, 2, 6), dt.datetime(2024, 11, 2, 6), "café", None),
            ("u4", dt.datetime(2024, 11, 2, 7), dt.datetime(2024, 11, 2, 7), "", "person"),
            ("u5", dt.datetime(2024, 11, 2, 8), dt.datetime(2024, 11, 2, 8), None, "person")]
    log = spark.createDataFrame(rows, schemas.SEARCH_LOG)
    base = work_dir(spark, "t-export")
    store = CheckpointStore(spark, f"{base}/ckpt")
    batch, folder = export.export_incremental(spark, log, store, f"{base}/x",
                                              dt.date(2024, 11, 4))
    assert folder.endswith("/t11/20241104_initial")
    back = {r.userid: r for r in export.read_export(spark, folder).collect()}
    assert back["u1"].createdat == "2024-11-01 01:02:03.004000"
    for userid, _, _, keyword, kind in rows:
        assert (back[userid].keyword, back[userid].searchtype) == (keyword, kind)
    # A later run on the same day writes a new folder beside the first.
    more = log.unionByName(spark.createDataFrame(
        [("u6", dt.datetime(2024, 11, 3), dt.datetime(2024, 11, 3), "k", "tv")],
        schemas.SEARCH_LOG))
    _, second = export.export_incremental(spark, more, store, f"{base}/x", dt.date(2024, 11, 4))
    assert second != folder and export.read_export(spark, second).count() == 1
    assert export.read_export(spark, folder).count() == len(rows)
    # Nothing new: nothing written, nothing recorded.
    assert export.export_incremental(spark, more, store, f"{base}/x",
                                     dt.date(2024, 11, 4)) == (None, None)
    assert store.commits(1002).count() == 2


def test_full_export_counts_and_empty_table(spark, log):
    base = work_dir(spark, "t-full")
    count, folder = export.export_full(spark, log, f"{base}/x", dt.date(2024, 11, 4))
    with pytest.raises(FileExistsError):
        export.export_full(spark, log, f"{base}/x", dt.date(2024, 11, 4))
    assert count == log.count() and "/full/t11/20241104_full_load" in folder
    empty = log.limit(0)
    assert export.export_full(spark, empty, f"{base}/y", dt.date(2024, 11, 4)) == (0, None)


def test_recover_mark_months(spark, log):
    base = work_dir(spark, "t-recover")
    store = CheckpointStore(spark, f"{base}/ckpt")
    export.export_incremental(spark, log, store, f"{base}/x", dt.date(2024, 10, 30))
    top = log.agg(F.max("createdat")).first()[0]
    same = export.recover_mark(spark, f"{base}/x", dt.date(2024, 10, 31)).first()
    assert (same.month_folder, same.recovered_mark) == ("t10", top)
    fallback = export.recover_mark(spark, f"{base}/x", dt.date(2024, 11, 2)).first()
    assert fallback.month_folder == "t10"
    assert export.recover_mark(spark, f"{base}/x", dt.date(2025, 1, 5)).first()[0] is None


def test_publish_reads_every_part_and_reconciles(spark, sf001):
    prof = profile.user_profiles(*(read_table(spark, sf001, n) for n in
                                   ("search_log", "category_map", "user_map", "region_map")))
    base = work_dir(spark, "t-publish")
    with pytest.raises(FileNotFoundError):
        publish_profiles(spark, f"{base}/p", 11, "parquet", {"path": f"{base}/wh"})
    assert not os.path.exists(f"{base}/wh".replace("file:", ""))
    write_profiles(prof.repartition(3), f"{base}/p", 11)
    assert read_profiles(spark, f"{base}/p", 11).count() == prof.count()
    first = publish_profiles(spark, f"{base}/p", 11, "parquet", {"path": f"{base}/wh"}).first()
    assert (first.rows_before, first.rows_added) == (0, prof.count())
    again = publish_profiles(spark, f"{base}/p", 11, "parquet", {"path": f"{base}/wh"}).first()
    assert (again.rows_before, again.rows_after) == (prof.count(), 2 * prof.count())
    back = read_profiles(spark, f"{base}/p", 11)
    assert sorted(back.collect()) == sorted(prof.collect())


def test_profile_job_from_csv_to_csv(spark, sf001):
    """Export the log to the raw CSV zone, publish the maps, run the job, read it back."""
    tables = {n: read_table(spark, sf001, n)
              for n in ("search_log", "category_map", "user_map", "region_map")}
    base = work_dir(spark, "t-profile-job")
    store = CheckpointStore(spark, f"{base}/ckpt")
    export.export_incremental(spark, tables["search_log"], store, f"{base}/raw",
                              dt.date(2024, 11, 4))
    write_dimensions(tables["category_map"], tables["user_map"], tables["region_map"],
                     f"{base}/maps", 11)
    out = run_profile_job(spark, f"{base}/raw", f"{base}/maps", f"{base}/out", 11)
    assert out.startswith(f"{base}/out/t11/version=")
    expected = profile.user_profiles(*tables.values())
    assert sorted(read_profiles(spark, f"{base}/out", 11).collect()) == sorted(
        expected.collect())


def test_lookup_users_by_each_key(spark, sf001):
    from searchscope.operators.accounts import lookup_users
    accts = read_table(spark, sf001, "accounts")
    some = accts.orderBy("_id").limit(5)
    for by in ("_id", "email", "username"):
        got = lookup_users(accts, some.select(by), by)
        assert sorted(got.collect()) == sorted(some.collect())
        assert "password" not in got.columns


def test_inclusive_archive_takes_late_boundary_rows_once(spark, log):
    base = work_dir(spark, "t-inclusive")
    store = CheckpointStore(spark, f"{base}/ckpt")
    archive.archive_incremental(spark, log, store, f"{base}/a")
    mark = store.mark(1001)
    # A made-up late arrival stamped exactly at the mark, plus a copy of a row already there.
    late = spark.createDataFrame([("late-user", mark, mark, "late keyword", "tv")],
                                 schemas.SEARCH_LOG)
    grown = log.unionByName(late)
    assert archive.archive_incremental(spark, grown, store, f"{base}/a") is None
    assert archive.archive_incremental(spark, grown, store, f"{base}/a", inclusive=True)
    got = archive.read_archive(spark, f"{base}/a")
    assert _sorted(got, ARCHIVE_COLS) == _sorted(grown, ARCHIVE_COLS)
    # Nothing new at or after the mark: a further inclusive run adds nothing.
    archive.archive_incremental(spark, grown, store, f"{base}/a", inclusive=True)
    assert archive.read_archive(spark, f"{base}/a").count() == grown.count()
    assert store.mark(1001) == mark
    # Another late row at the same mark is found by the next inclusive run.
    archive.archive_incremental(spark, grown.unionByName(late), store, f"{base}/a", inclusive=True)
    assert archive.read_archive(spark, f"{base}/a").count() == grown.count() + 1


def test_export_stopped_after_its_write_is_finished_on_another_day(spark, log, monkeypatch):
    base = work_dir(spark, "t-export-retry")
    store = CheckpointStore(spark, f"{base}/c")
    with monkeypatch.context() as stopped:
        stopped.setattr(CheckpointStore, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            export.export_incremental(spark, log, store, f"{base}/x", dt.date(2024, 11, 3))
    _, folder = export.export_incremental(spark, log, store, f"{base}/x", dt.date(2024, 11, 4))
    assert folder.endswith("/t11/20241103_initial")
    assert export.read_export(spark, folder).count() == log.count()
    assert store.commits(1002).count() == 1


def test_validated_documents_split_into_clean_and_quarantine(spark, sf001):
    from searchscope.operators import history
    validated = history.validate_searches(read_table(spark, sf001, "search_documents"),
                                          dt.datetime(2024, 11, 4))
    path = work_dir(spark, "t-validated")
    history.write_validated(validated, path)
    clean = history.clean_documents(spark, path)
    quarantine = history.quarantined_documents(spark, path)
    assert clean.count() == validated.where(F.col("reject_reason").isNull()).count()
    assert quarantine.where(F.col("reject_reason").isNull()).count() == 0
    assert clean.count() + quarantine.count() == validated.count()


def test_republish_with_key_adds_nothing(spark, sf001):
    prof = profile.user_profiles(*(read_table(spark, sf001, n) for n in
                                   ("search_log", "category_map", "user_map", "region_map")))
    base = work_dir(spark, "t-republish")
    write_profiles(prof, f"{base}/p", 11)
    target = {"path": f"{base}/wh"}
    keys = ["userid", "month", "Most_Search", "location"]
    first = publish_profiles(spark, f"{base}/p", 11, "parquet", target, skip_existing=keys).first()
    again = publish_profiles(spark, f"{base}/p", 11, "parquet", target, skip_existing=keys).first()
    assert first.rows_added == prof.count() and again.rows_added == 0


def test_export_recovers_its_mark_when_the_store_is_lost(spark, log):
    base = work_dir(spark, "t-export-recover")
    middle = wall_clock(dt.datetime(2024, 10, 15))
    early = log.where(F.col("createdat") <= middle)
    export.export_incremental(spark, early, CheckpointStore(spark, f"{base}/c1"), f"{base}/x",
                              dt.date(2024, 11, 3))
    # A new, empty store: without recovery everything would be exported again.
    _, folder = export.export_incremental(spark, log, CheckpointStore(spark, f"{base}/c2"),
                                          f"{base}/x", dt.date(2024, 11, 4), recover=True)
    again = export.read_export(spark, folder)
    # The recovered mark is the latest time in the first export, so the second
    # holds exactly the rows after the cut.
    assert again.count() == log.where(F.col("createdat") > middle).count()
    assert again.where(F.col("createdat") <= "2024-10-15 00:00:00.000000").count() == 0


def test_raw_zone_rejects_files_with_reordered_columns(spark):
    from searchscope.sources.files import read_search_log_csv
    base = work_dir(spark, "t-reordered").replace("file:", "")
    folder = os.path.join(base, "t9", "batch")
    os.makedirs(folder)
    # Made-up daily file whose header lists the columns in another order.
    with open(os.path.join(folder, "20240902.csv"), "w") as fh:
        fh.write("createdat,userid,cassandra_timestamp,keyword,searchtype\n"
                 "2024-09-02 10:00:00,u1,2024-09-02 03:00:00,alpha,movie\n")
    with pytest.raises(Exception):
        read_search_log_csv(spark, base, 9).collect()
    # Month 1 never reads the month-10 folder.
    os.makedirs(os.path.join(base, "t10"))
    with open(os.path.join(base, "t10", "20241001.csv"), "w") as fh:
        fh.write("userid,createdat,cassandra_timestamp,keyword,searchtype\n"
                 "u2,2024-10-01 10:00:00,2024-10-01 03:00:00,beta,tv\n")
    assert read_search_log_csv(spark, base, 10).count() == 1
    with pytest.raises(Exception):
        read_search_log_csv(spark, base, 1).count()


def test_ingest_time_cursor_misses_no_late_rows(spark, log):
    """Two runs: the first sees rows ingested by a cut-off, the second all rows."""
    cut = wall_clock(dt.datetime(2024, 10, 10))
    first_view = log.where(F.col("cassandra_timestamp") <= cut)
    exported = {}
    for cursor in ("createdat", "cassandra_timestamp"):
        base = work_dir(spark, f"t-cursor-{cursor}")
        store = CheckpointStore(spark, f"{base}/ckpt")
        folders = []
        for view, day in ((first_view, dt.date(2024, 10, 10)), (log, dt.date(2024, 11, 4))):
            _, folder = export.export_incremental(spark, view, store, f"{base}/x", day,
                                                  cursor=cursor)
            folders.append(folder)
        exported[cursor] = sum(export.read_export(spark, f).count() for f in folders if f)
    assert exported["cassandra_timestamp"] == log.count()
    assert exported["createdat"] < log.count()


def test_admitted_users_join_the_accounts_without_passwords(spark):
    # Made-up decisions.
    path = work_dir(spark, "accounts")
    accounts.append_accounts(spark.createDataFrame(
        [(1, "a@x.org", "ann", "admitted"), (2, "b@x.org", "ann", "username_taken")],
        "request_id long, email string, username string, decision string"), path)
    stored = spark.read.parquet(path)
    assert stored.columns == ["_id", "username", "email", "image"]
    assert [(r.username, r.email) for r in stored.collect()] == [("ann", "a@x.org")]


def test_validated_empty_collection(spark):
    path = work_dir(spark, "validated")
    empty = spark.createDataFrame([], schemas.SEARCH_DOCUMENT)
    history.write_validated(history.validate_searches(empty, dt.datetime(2024, 11, 4)), path)
    assert history.read_validated(spark, path).isEmpty()
    assert history.clean_documents(spark, path).isEmpty()


def test_large_csv_outputs_are_cut_into_files(spark, tmp_path):
    """One task reads a whole file, so that a file must not grow with the table."""
    write_csv(spark.range(0, 1_200_000, 1, 1), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
