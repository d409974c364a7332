"""Jobs that store accounts, rebuild months and run the whole chain."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from searchscope.jobs import accounts, chain, profile
from searchscope.operators.accounts import account_rows, admit_signups_serial
from searchscope.plans import jobs as plans
from searchscope.schemas import CHANGE_FEED
from searchscope.session import work_dir
from searchscope.sinks.files import table_row_count, write_csv
from searchscope.sources import read_table, table_path
from searchscope.streaming.jobs import read_ingested
from searchscope.streaming.sources import read_change_feed


def test_registering_again_adds_nothing(spark, odd):
    base, signups = work_dir(spark, "test-accounts"), read_table(spark, odd, "signups")
    before = read_table(spark, odd, "accounts").withColumn("request_id",
                                                           F.lit(None).cast("long"))
    before.write.parquet(f"{base}/accounts")
    admitted = {r.request_id: (r.username, r.email) for r in admit_signups_serial(
        signups, before).where("decision = 'admitted'").collect()}
    added = accounts.register_signups(spark, signups, f"{base}/accounts", f"{base}/new1")
    assert added == len(admitted) > 0
    rows = accounts.read_accounts(spark, f"{base}/accounts").collect()
    new = [r for r in rows if r.request_id is not None]
    assert {r.request_id: (r.username, r.email) for r in new} == admitted
    assert len({r._id for r in rows}) == len(rows)
    assert all(len(r._id) == 24 and r._id == r._id.lower() for r in new)
    assert {r.image for r in new} <= {f"/avatar{i}.png" for i in (1, 2, 3)}
    assert accounts.register_signups(spark, signups, f"{base}/accounts", f"{base}/new2") == 0
    assert accounts.read_accounts(spark, f"{base}/accounts").count() == len(rows)


def test_an_id_that_is_taken_is_replaced(spark):
    decisions = spark.createDataFrame([(1, "e@x.y", "n", "admitted")],
                                      "request_id long, email string, username string, "
                                      "decision string")
    none = spark.createDataFrame([], "_id string")
    first = account_rows(decisions, none).select("_id")
    assert account_rows(decisions, first).first()._id != first.first()._id


def _files(folder, month):
    return {path: os.stat(path).st_mtime_ns
            for path in glob.glob(f"{folder}/profile_month={month}/*")}


def test_rebuilding_a_month_leaves_the_others(spark, sf0001):
    base, log = work_dir(spark, "test-backfill"), read_table(spark, sf0001, "search_log")
    for name in ("category_map", "user_map", "region_map"):
        write_csv(read_table(spark, sf0001, name), f"{base}/My {name}")
    paths = tuple(f"{base}/My {name}" for name in ("category_map", "user_map", "region_map"))
    out = f"{base}/out"
    folder = out.removeprefix("file:")
    months = profile.rebuild_profiles(spark, log, lambda month: paths, out)
    assert months == profile.months_of(log) and len(months) > 2
    others = {month: _files(folder, month) for month in months if month != "2024-10"}
    before = {tuple(r) for r in profile.read_monthly_profiles(spark, out).collect()}
    fewer = log.where(F.col("userid") != log.first()["userid"])
    profile.rebuild_profiles(spark, fewer, lambda month: paths, out, ["2024-10"])
    assert others == {month: _files(folder, month) for month in others}
    after = {tuple(r) for r in profile.read_monthly_profiles(spark, out).collect()}
    assert {r for r in before if r[0] != "2024-10"} == {r for r in after if r[0] != "2024-10"}
    profile.rebuild_profiles(spark, log.limit(0), lambda month: paths, out, ["2024-10"])
    left = profile.read_monthly_profiles(spark, out)
    assert left.where("profile_month = '2024-10'").count() == 0 and left.count() > 0


def test_a_second_run_of_the_chain_adds_only_what_is_new(spark, sf0001):
    base = work_dir(spark, "test-chain")
    feed = spark.read.schema(CHANGE_FEED).parquet(table_path(sf0001, "change_feed"))
    early = F.col("seq") % 2 == 0  # the other half arrives later, whatever its event times
    maps = tuple(read_table(spark, sf0001, n) for n in ("category_map", "user_map", "region_map"))
    warehouse = {"path": f"{base}/warehouse"}

    def run():
        return chain.feed_to_profiles(spark, read_change_feed(spark, f"{base}/feed"), maps,
                                      f"{base}/chain", dt.date(2024, 11, 4), warehouse)

    feed.where(early).write.parquet(f"{base}/feed")
    first = run()
    published = table_row_count(spark, "parquet", warehouse)
    assert run() == 0 and table_row_count(spark, "parquet", warehouse) == published > 0
    feed.where(~early).write.mode("append").parquet(f"{base}/feed")
    second = run()
    assert first > 0 and second > 0
    assert read_ingested(spark, f"{base}/chain/events").count() == first + second
    whole = {tuple(r) for r in plans.feed_to_profiles(spark, sf0001).collect()}
    rows = profile.read_profiles(spark, f"{base}/chain/profiles", 11).collect()
    assert {tuple(r) for r in rows} == whole
