"""The checkpoint store and the restart-safe batch protocol.

A batch job moves the rows ``(mark, bound]`` of a source to a sink and then
records ``bound`` as its new mark.  Data and mark are two commits, so the
protocol makes every step repeatable:

1. **Plan.**  Read the mark; if a batch for that mark is already pending,
   reuse its bounds and target, otherwise fix the bound (the source maximum)
   and record the batch as pending.
2. **Write.**  Write the batch in its final place, a folder of its own,
   observing its row count and maximum in the same pass.
3. **Commit.**  Append the checkpoint row.

A run that stops anywhere before 3 leaves the mark unchanged; the next run
finds the pending batch and writes its folder anew, so no row is kept twice.
No file is moved, and every reader of the sink sees the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

COMMIT_SCHEMA = StructType([
    StructField("id", LongType(), True),
    StructField("last_etl_time", TimestampNTZType(), True),
    StructField("num_records_processed", LongType(), True),
    StructField("batch_id", StringType(), True),
])


@dataclass(frozen=True)
class Batch:
    job: int
    batch_id: str
    lower: dt.datetime | None
    upper: dt.datetime
    target: str | None = None


@dataclass(frozen=True)
class Written:
    rows: int
    max_value: dt.datetime | None


def _token(t: dt.datetime | None) -> str:
    return "initial" if t is None else t.strftime("%Y%m%dT%H%M%S%f")


class CheckpointStore:
    """Audit rows of batch jobs: a legacy table plus the records this store writes.

    ``history`` is an existing checkpoint table (``id, last_etl_time,
    num_records_processed``) that is read but never written; ``path`` is a
    folder on shared storage.  Each record (pending batch, commit) is one
    small JSON file created exclusively through
    the Hadoop file system, like Spark's own streaming metadata logs: a
    record written twice is a no-op, and no Spark job runs for bookkeeping.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.history = history

    # -- low-level -----------------------------------------------------
    def _fs(self, path: str):
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.exists(jpath))

    def _put(self, kind: str, name: str, record: dict) -> None:
        fs, jpath = self._fs(f"{self.path}/{kind}/{name}.json")
        if fs.exists(jpath):
            return
        data = json.dumps(record, default=_encode).encode("utf-8")
        try:
            out = fs.create(jpath, False)
        except Exception as exc:
            if fs.exists(jpath):
                return
            raise OSError(f"could not record {jpath}") from exc
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def _all(self, kind: str) -> list[dict]:
        fs, folder = self._fs(f"{self.path}/{kind}")
        if not fs.exists(folder):
            return []
        records = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if not name.endswith(".json"):
                continue
            stream = fs.open(status.getPath())
            try:
                reader = self.spark._jvm.java.io.BufferedReader(
                    self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                text = "".join(iter(reader.readLine, None))
            finally:
                stream.close()
            records.append(json.loads(text, object_hook=_decode))
        return records

    # -- marks ---------------------------------------------------------
    def _commits(self) -> list[dict]:
        return self._all("commits")

    def rows(self) -> DataFrame:
        """Every checkpoint row, legacy and new."""
        new = self.spark.createDataFrame(
            [(c["id"], c["last_etl_time"], c["num_records_processed"], c["batch_id"])
             for c in self._commits()], COMMIT_SCHEMA).select(
            "id", "last_etl_time", "num_records_processed")
        if self.history is None:
            return new
        return self.history.select("id", "last_etl_time", "num_records_processed").unionByName(new)

    def commits(self, job: int) -> DataFrame:
        return self.spark.createDataFrame(
            [(c["id"], c["last_etl_time"], c["num_records_processed"], c["batch_id"])
             for c in self._commits() if c["id"] == job], COMMIT_SCHEMA)

    def mark(self, job: int) -> dt.datetime | None:
        marks = [c["last_etl_time"] for c in self._commits()
                 if c["id"] == job and c["last_etl_time"] is not None]
        if self.history is not None:
            row = self.history.where(F.col("id") == job).agg(F.max("last_etl_time")).first()
            if row is not None and row[0] is not None:
                marks.append(row[0])
        return max(marks) if marks else None

    # -- batch records -------------------------------------------------
    def open_batch(self, job: int, lower: dt.datetime | None) -> Batch | None:
        """The uncommitted pending batch that starts at ``lower``, if any."""
        committed = {c["batch_id"] for c in self._commits()}
        pending = [p for p in self._all("pending")
                   if p["id"] == job and p["lower"] == lower and p["batch_id"] not in committed]
        if not pending:
            return None
        p = max(pending, key=lambda r: r["upper"])
        return Batch(job, p["batch_id"], p["lower"], p["upper"], p.get("target"))

    def open_new_batch(self, job: int, lower: dt.datetime | None, upper: dt.datetime,
                       target: str | None = None) -> Batch:
        # Runs that include the mark can repeat the same bounds; each is a batch of its own.
        bounds = f"{job}-{_token(lower)}-{_token(upper)}-"
        earlier = sum(c["batch_id"].startswith(bounds) for c in self._commits())
        batch = Batch(job, f"{bounds}{earlier}", lower, upper, target)
        self._put("pending", batch.batch_id, {"id": job, "batch_id": batch.batch_id,
                                              "lower": lower, "upper": upper, "target": target})
        return batch

    def commit(self, batch: Batch, written: Written) -> None:
        """Record the batch's mark and row count; the last step of a batch.

        A batch that turned out empty (an inclusive check at the mark that
        found nothing new) is closed at its lower bound, so the mark stays.
        """
        last = written.max_value if written.max_value is not None else batch.lower
        self._put("commits", batch.batch_id,
                  {"id": batch.job, "last_etl_time": last,
                   "num_records_processed": written.rows, "batch_id": batch.batch_id})


def _encode(value):
    if isinstance(value, dt.datetime):
        return {"__ts__": value.isoformat()}
    raise TypeError(f"cannot record {type(value).__name__}")


def _decode(obj: dict):
    if set(obj) == {"__ts__"}:
        return dt.datetime.fromisoformat(obj["__ts__"])
    return obj


def plan_batch(store: CheckpointStore, source: DataFrame, job: int,
               column: str = "createdat", inclusive: bool = False,
               fallback_mark=None, target=None) -> Batch | None:
    """Reuse the pending batch of the current mark, or fix a new bound.

    ``fallback_mark`` stands in when the store holds no mark for the job
    (for example one recovered from earlier output).  ``target`` names a new
    batch's output folder from its lower bound.  Returns None when the
    source is empty or holds nothing after the mark (nothing at or after it
    when ``inclusive``).
    """
    mark = store.mark(job)
    if mark is None:
        mark = fallback_mark
    pending = store.open_batch(job, mark)
    if pending is not None:
        return pending
    upper = source.agg(F.max(column)).first()[0]
    if upper is None or (mark is not None and (upper < mark or (upper == mark
                                                                 and not inclusive))):
        return None
    return store.open_new_batch(job, mark, upper, target(mark) if target else None)


def write_batch(rows: DataFrame, writer, path: str, column: str = "createdat") -> Written:
    """Write a batch's rows with ``writer(df, path)``, observing their count and maximum."""
    observed = Observation(f"batch_{uuid.uuid4().hex}")
    writer(rows.observe(observed, F.count(F.lit(1)).alias("rows"), F.max(column).alias("mx")),
           path)
    return Written(int(observed.get["rows"]), observed.get["mx"])


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write of this folder has ended; an interrupted one lacks Spark's marker file."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return bool(marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker))
