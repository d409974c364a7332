"""Session construction and the shared work folder.

Jobs that write intermediate or output files (archives, exports, stream
checkpoints) put them under the session's checkpoint directory, which on a
cluster is a shared, fault-tolerant file system named by
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "searchscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured for the library: UTC, AQE, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Streaming state, where a job keeps any, lives in RocksDB, off the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set from ``spark.checkpoint.dir`` if needed."""
    return _checkpoint_root(spark)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="searchscope-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder so jobs "
        "can write checkpoints and work tables that survive executor loss")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the session's checkpoint directory."""
    return f"{_checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder of fixed name that all sessions with the same ``spark.checkpoint.dir`` share.

    Without that setting, it lasts as long as the session's own checkpoint directory."""
    root = _checkpoint_root(spark)
    return f"{spark.sparkContext.getConf().get('spark.checkpoint.dir', root).rstrip('/')}/{name}"


def ship_with_tasks(module) -> None:
    """Send a module's Python functions to executors by value.

    Pandas UDFs defined in this package then run on executors that do not
    have the package installed (for example a shared cluster).
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
