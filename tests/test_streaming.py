"""Streaming jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from searchscope import schemas
from searchscope.functions.time import wall_clock
from searchscope.session import work_dir
from searchscope.sources import read_table, table_path
from searchscope.streaming import jobs
from searchscope.streaming.sources import read_change_feed, read_topic

TIME_FORM = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?", re.ASCII)


def decode(value):
    """The topic rules, one message at a time: (reason, raw, fields)."""
    if value is None:
        return "null_value", None, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None, None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", text, None
    if not isinstance(obj, dict):
        return "bad_json", text, None
    user = obj.get("userId")
    if not isinstance(user, str) or user == "":
        return "missing_user", text, None
    created = obj.get("createdAt")
    if not isinstance(created, str) or not TIME_FORM.fullmatch(created):
        return "bad_time", text, None
    try:
        when = dt.datetime.fromisoformat(created.replace("T", " "))
    except ValueError:
        return "bad_time", text, None

    def text_field(name):
        v = obj.get(name)
        return v if isinstance(v, str) else None
    return None, text, (user, when, text_field("keyword"), text_field("searchType"))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def expected(spark, root):
    rows = read_table(spark, root, "topic_messages").collect()
    accepted, rejected = {}, {}
    for r in rows:
        reason, raw, fields = decode(r.value)
        if reason is None:
            accepted[(r.partition, r.offset)] = (fields, r.timestamp)
        else:
            rejected[(r.partition, r.offset)] = (reason, raw)
    return accepted, rejected


def _run_ingest(spark, root, dedupe=False):
    base = work_dir(spark, "test-ingest")
    start = jobs.start_ingest_deduplicated if dedupe else jobs.start_ingest
    jobs.run_available_now(start(read_topic(spark, table_path(root, "topic_messages")),
                                 f"{base}/events", f"{base}/rejects", f"{base}/ckpt"))
    read = jobs.read_deduplicated if dedupe else jobs.read_ingested
    return (read(spark, f"{base}/events"),
            jobs.read_ingested(spark, f"{base}/rejects", jobs.INGEST_REJECTS))


def test_ingest_accepts_and_rejects(spark, root, expected):
    accepted, rejected = expected
    events, rejects = _run_ingest(spark, root)
    got = {(r.partition, r.offset): (r.userid, r.createdat, r.keyword, r.searchtype)
           for r in events.collect()}
    assert events.where(F.col("cassandra_timestamp").isNull()).count() == 0
    assert got == {k: v[0] for k, v in accepted.items()}
    got_rej = {(r.partition, r.offset): (r.reason, r.raw) for r in rejects.collect()}
    assert got_rej == rejected


def test_ingest_deduplicated(spark, root, expected):
    accepted, rejected = expected
    best = {}
    for key, (fields, stamp) in accepted.items():
        payload = (fields[0], fields[3], fields[2], fields[1])
        cand = (stamp, key[0], key[1])
        if payload not in best or cand < best[payload]:
            best[payload] = cand
    events, rejects = _run_ingest(spark, root, dedupe=True)
    got = {(r.partition, r.offset) for r in events.collect()}
    assert got == {(c[1], c[2]) for c in best.values()}
    assert events.count() == len(best)
    assert {(r.partition, r.offset): (r.reason, r.raw) for r in rejects.collect()} == rejected


def test_ingest_resume_equals_one_run(spark, root):
    base = work_dir(spark, "test-resume")
    topic = read_table(spark, root, "topic_messages")
    cut = F.col("timestamp") < wall_clock(dt.datetime(2024, 10, 1))
    topic.where(cut).write.parquet(f"{base}/topic")
    args = (f"{base}/events", f"{base}/rejects", f"{base}/ckpt")
    jobs.run_available_now(jobs.start_ingest(read_topic(spark, f"{base}/topic"), *args))
    topic.where(~cut).write.mode("append").parquet(f"{base}/topic")
    jobs.run_available_now(jobs.start_ingest(read_topic(spark, f"{base}/topic"), *args))
    once, once_rej = _run_ingest(spark, root)
    cols = ["partition", "offset", "userid", "createdat", "keyword", "searchtype"]
    resumed = jobs.read_ingested(spark, f"{base}/events").select(*cols)
    assert sorted(resumed.collect()) == sorted(once.select(*cols).collect())
    assert sorted(jobs.read_ingested(spark, f"{base}/rejects", jobs.INGEST_REJECTS).collect()) == sorted(
        once_rej.collect())


def _kept_changes(spark, root):
    kept = {}
    for r in read_table(spark, root, "change_feed").collect():
        if r.operationType in ("insert", "update", "delete", "replace") and r.fullDocument:
            d = r.fullDocument
            created = (d.createdAt.strftime("%Y-%m-%dT%H:%M:%S.%f")
                       if d.createdAt is not None else None)
            kept[r.seq] = {"userId": d.userId, "searchType": d.searchType,
                           "keyword": d.keyword, "createdAt": created}
    return kept


def test_relay_messages(spark, root):
    base = work_dir(spark, "test-relay")
    q = jobs.start_relay(read_change_feed(spark, table_path(root, "change_feed")),
                         f"{base}/topic", f"{base}/ckpt")
    jobs.run_available_now([q])
    got = spark.read.parquet(f"{base}/topic").collect()
    kept = _kept_changes(spark, root)
    assert len(got) == len(kept)
    for r in got:
        assert json.loads(r.value) == kept[r.seq]
        assert (r.userId, r.searchType, r.keyword, r.createdAt) == tuple(kept[r.seq].values())


def test_relay_publishes_in_feed_order(spark, root):
    base = work_dir(spark, "test-relay-order")
    feed = read_table(spark, root, "change_feed")
    feed.orderBy(F.xxhash64("seq")).write.parquet(f"{base}/feed")
    jobs.run_available_now([jobs.start_relay(read_change_feed(spark, f"{base}/feed"),
                                             f"{base}/topic", f"{base}/ckpt")])
    published = (spark.read.parquet(f"{base}/topic").select(
        "seq", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row"))
        .collect())
    expected = [r.seq for r in jobs.kept_changes(feed).orderBy("cluster_time", "seq").collect()]
    assert [r.seq for r in sorted(published, key=lambda r: (r.file, r.row))] == expected


def test_relay_resume_publishes_rest_once(spark, root):
    base = work_dir(spark, "test-relay-resume")
    feed = read_table(spark, root, "change_feed")
    cut = F.col("cluster_time") < wall_clock(dt.datetime(2024, 10, 1))
    feed.where(cut).write.parquet(f"{base}/feed")
    for _ in range(2):
        q = jobs.start_relay(read_change_feed(spark, f"{base}/feed"), f"{base}/topic",
                             f"{base}/ckpt")
        jobs.run_available_now([q])
        if _ == 0:
            first = {r.seq for r in spark.read.parquet(f"{base}/topic").select("seq").collect()}
            feed.where(~cut).write.mode("append").parquet(f"{base}/feed")
    seqs = [r.seq for r in spark.read.parquet(f"{base}/topic").select("seq").collect()]
    assert len(seqs) == len(set(seqs)) == len(_kept_changes(spark, root))
    assert first < set(seqs)


def test_direct_ingest_rejects_unusable(spark):
    # Made-up change events: one usable, one without user, one without time,
    # one delete without a document and one invalidate.
    from searchscope.schemas import CHANGE_FEED
    doc = ("d1", "u1", 1, "/i.jpg", "T", "movie", dt.datetime(2024, 9, 1, 10), "k")
    rows = [(1, dt.datetime(2024, 9, 1), "insert", "d1", doc),
            (2, dt.datetime(2024, 9, 2), "update", "d2", ("d2", "", 2, None, "T", "tv",
                                                         dt.datetime(2024, 9, 1), "k")),
            (3, dt.datetime(2024, 9, 3), "replace", "d3", ("d3", "u3", 3, None, "T", "tv",
                                                          None, "k")),
            (4, dt.datetime(2024, 9, 4), "delete", "d1", None),
            (5, dt.datetime(2024, 9, 5), "invalidate", None, None)]
    base = work_dir(spark, "test-direct")
    spark.createDataFrame(rows, CHANGE_FEED).write.parquet(f"{base}/feed")
    jobs.run_available_now(jobs.start_direct_ingest(
        read_change_feed(spark, f"{base}/feed"), f"{base}/events", f"{base}/rejects",
        f"{base}/ckpt"))
    events = jobs.read_ingested(spark, f"{base}/events", jobs.DIRECT_EVENTS)
    assert [r.seq for r in events.collect()] == [1]
    rej = {r.seq: r.reason
           for r in jobs.read_ingested(spark, f"{base}/rejects", jobs.DIRECT_REJECTS).collect()}
    assert rej == {2: "missing_user", 3: "missing_time"}


def test_ingest_over_many_micro_batches_equals_one(spark, root):
    base = work_dir(spark, "test-batches")
    read_table(spark, root, "topic_messages").repartition(4).write.parquet(f"{base}/topic")
    stream = read_topic(spark, f"{base}/topic", options={"maxFilesPerTrigger": "1"})
    jobs.run_available_now(jobs.start_ingest(stream, f"{base}/events", f"{base}/rejects",
                                             f"{base}/ckpt"))
    batches = jobs.read_ingested(spark, f"{base}/events").select(
        "partition", "offset", "userid", "createdat", "keyword", "searchtype")
    once, once_rej = _run_ingest(spark, root)
    assert sorted(batches.collect()) == sorted(once.select(*batches.columns).collect())
    published = spark.read.parquet(f"{base}/events").select("batch").distinct().count()
    assert published >= 4
    assert sorted(jobs.read_ingested(spark, f"{base}/rejects", jobs.INGEST_REJECTS).collect()) \
        == sorted(once_rej.collect())


def _messages(spark, values):
    """A topic folder with made-up message texts."""
    rows = [("search", 0, i, dt.datetime(2024, 10, 1, 0, 0, i), None, bytearray(v, "utf-8"))
            for i, v in enumerate(values)]
    schema = ("topic string, partition int, offset long, timestamp timestamp_ntz, key binary, "
              "value binary")
    path = work_dir(spark, "test-topic")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return path


GOOD = '{"userId": "u%d", "searchType": "tv", "keyword": "k", "createdAt": "2024-10-01 00:00:00"}'


def test_two_streams_fill_one_table(spark):
    base = work_dir(spark, "test-two-streams")
    for stream in range(2):
        topic = _messages(spark, [GOOD % (10 * stream + i) for i in range(3)])
        for _ in range(2):  # the second start finds nothing new
            jobs.run_available_now(jobs.start_ingest(
                read_topic(spark, topic), f"{base}/events", f"{base}/rejects",
                f"{base}/checkpoint-{stream}"))
    stored = jobs.read_ingested(spark, f"{base}/events")
    assert sorted(r.userid for r in stored.collect()) == ["u0", "u1", "u10", "u11", "u12", "u2"]


@pytest.mark.parametrize("start", [jobs.start_ingest, jobs.start_ingest_deduplicated])
def test_json_must_be_one_whole_object(spark, start):
    repeated = GOOD.replace("{", '{"keyword": "first", ') % 1
    topic = _messages(spark, [GOOD % 0, GOOD % 0 + " trailing", GOOD % 0 + GOOD % 0,
                                    GOOD % 0 + "," + GOOD % 0, repeated, "[1]"])
    base = work_dir(spark, "test-json")
    jobs.run_available_now(start(read_topic(spark, topic), f"{base}/events", f"{base}/rejects",
                                 f"{base}/checkpoint"))
    events = jobs.read_ingested(spark, f"{base}/events").collect()
    assert sorted((r.userid, r.keyword) for r in events) == [("u0", "k"), ("u1", "k")]
    rejects = jobs.read_ingested(spark, f"{base}/rejects", jobs.INGEST_REJECTS).collect()
    assert sorted((r.offset, r.reason) for r in rejects) == [
        (i, "bad_json") for i in (1, 2, 3, 5)]


def test_earliest_copy_wins_across_micro_batches(spark):
    base = work_dir(spark, "test-late-copy")
    late_year = GOOD.replace("2024", "9999") % 7
    messages = spark.createDataFrame(
        [("t", 0, 0, dt.datetime(2024, 10, 2), None, bytearray(GOOD % 1, "utf-8")),
         ("t", 0, 1, dt.datetime(2024, 10, 3), None, bytearray(late_year, "utf-8"))],
        schemas.TOPIC_MESSAGES)
    earlier = messages.where("offset = 0").withColumns(
        {"partition": F.lit(1), "timestamp": F.col("timestamp") - F.expr("interval 1 day")})
    for part in (messages, earlier):
        part.write.mode("append").parquet(f"{base}/topic")
        jobs.run_available_now(jobs.start_ingest_deduplicated(
            read_topic(spark, f"{base}/topic"), f"{base}/events", f"{base}/rejects",
            f"{base}/checkpoint"))
    stored = jobs.read_deduplicated(spark, f"{base}/events").select(
        "userid", "partition", F.year("createdat")).collect()
    assert sorted(map(tuple, stored)) == [("u1", 1, 2024), ("u7", 0, 9999)]


def test_event_table_in_another_format(spark):
    base = work_dir(spark, "test-format")
    topic = _messages(spark, [GOOD % i for i in range(3)])
    jobs.run_available_now(jobs.start_ingest(
        read_topic(spark, topic), f"{base}/events", f"{base}/rejects", f"{base}/a", fmt="orc"))
    assert jobs.read_ingested(spark, f"{base}/events", fmt="orc").count() == 3
    # Any other format goes through its own writer.
    jobs.run_available_now(jobs.start_ingest(
        read_topic(spark, topic), "events", f"{base}/rejects", f"{base}/b", fmt="csv",
        options={"path": f"{base}/table"}))
    assert spark.read.csv(f"{base}/table").count() == 3
