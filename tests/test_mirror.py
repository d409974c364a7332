"""The search-history copy against applying the changes one by one."""

import datetime as dt
import random

import pytest

from searchscope.schemas import CHANGE_FEED
from searchscope.session import work_dir
from searchscope.streaming import jobs, mirror
from searchscope.streaming.sources import read_change_feed


@pytest.fixture(scope="module")
def changes():
    """Made-up changes of a few documents, with every kind of operation."""
    pick, rows = random.Random(2), []
    for seq in range(600):
        key = pick.choice([None, "a", "b", "c", "d", "e", *map(str, range(60))])
        kind = pick.choice(["insert", "update", "update", "replace", "delete", "invalidate"])
        document = (key, f"u{seq}", seq, None, "", "tv", None, "K") if pick.random() < 0.6 else None
        rows.append((seq, dt.datetime(2024, 9, 1) + dt.timedelta(seconds=pick.randrange(300)),
                     kind, key, document))
    return rows


def applied(changes):
    copy = {}
    for _, _, kind, key, document in sorted(changes, key=lambda c: (c[1], c[0])):
        if key is None or kind == "invalidate":
            continue
        if kind == "delete":
            copy.pop(key, None)
        elif document is not None:
            copy[key] = (key, *document[1:], False)
        elif key in copy:
            copy[key] = (*copy[key][:-1], True)
    return sorted(copy.values(), key=lambda d: d[0])


def test_any_order_and_a_restart_give_the_same_copy(spark, changes):
    shuffled = random.Random(3).sample(changes, len(changes))
    base = work_dir(spark, "test-mirror")
    for part in (shuffled[:200], shuffled[200:450], shuffled[450:] + shuffled[:40]):
        (spark.createDataFrame(part, CHANGE_FEED).repartition(3)
         .write.mode("append").parquet(f"{base}/feed"))
        feed = read_change_feed(spark, f"{base}/feed", options={"maxFilesPerTrigger": "1"})
        jobs.run_available_now([mirror.start_mirror(feed, f"{base}/state", f"{base}/marks")])
    assert sorted(map(tuple, mirror.read_mirror(spark, f"{base}/state").collect()),
                  key=lambda d: d[0]) == applied(changes)
    mirror.compact_mirror(spark, f"{base}/state", f"{base}/compacted")
    assert sorted(map(tuple, mirror.read_mirror(spark, f"{base}/compacted").collect()),
                  key=lambda d: d[0]) == applied(changes)


def test_a_batch_written_twice_changes_nothing(spark, changes):
    batch = mirror.reduce_changes(spark.createDataFrame(changes, CHANGE_FEED))
    twice = mirror.current_documents(batch.unionByName(batch))
    assert sorted(map(tuple, twice.collect()), key=lambda d: d[0]) == applied(changes)
