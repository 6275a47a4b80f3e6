"""Session helpers: a ready-made local session, the shared work folder, and
shipping this package's Python code to executors.

Jobs that write intermediate tables (staging tables, cleaned tables, CSV
logs, stream sinks and checkpoints) put them under the shared folder named
by ``spark.checkpoint.dir``. On a cluster that folder must be reachable from
every executor (HDFS, object storage, a shared mount); the library reads it
from the session and never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def build_session(master: str = "local[*]", app_name: str = "ledgerlight",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    turns a join into a broadcast join only after measuring the real size of
    the smaller side, and splits skewed join partitions. Streaming state is
    kept in RocksDB on local disk, so de-duplication state can outgrow the
    heap.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints."""
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that write tables")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable from the configured folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    sc.setCheckpointDir(shared_dir(spark))


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Serialise this package's Python functions by value into tasks.

    Python workers on executors then need no installed copy of the package:
    the extraction code travels with each task, as pandas does not.
    """
    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    from pyspark import cloudpickle

    import ledgerlight

    cloudpickle.register_pickle_by_value(ledgerlight)
    _SHIPPED.add(key)
