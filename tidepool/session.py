"""Session settings and the shared working folder.

Jobs that write intermediate tables, streaming state or outputs place them under the
folder the cluster names in ``spark.checkpoint.dir``. Only when that setting is unset
(a laptop or a test) is a private folder created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

PARTITION_ROWS = 500_000  # rows of the largest table in one part of a shuffle, about
PARTITION_SIZE = 16 << 20  # bytes of a shuffle for one task; in memory they take many times as much

# Settings every job relies on: UTC wall clock, adaptive execution with skew splitting,
# and Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidepool", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    })
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, a private folder is
    created and set in local mode; on a cluster that is an error, since a machine-local
    folder would not survive the loss of the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage; "
                             "jobs keep their tables and checkpoints there")
        root = tempfile.mkdtemp(prefix="tidepool-")
        spark.sparkContext.setCheckpointDir(root)  # from now on the folder that is found above
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def set_utc(spark: SparkSession) -> None:
    """Jobs compare and format instants in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def set_partitions(df: DataFrame) -> None:
    """Have shuffles deal rows out to enough parts for ``df``, whatever its size. Adaptive execution
    puts small parts together again and splits those of hot keys, so a task holds no more rows
    when the table grows."""
    conf = df.sparkSession.conf
    parts = max(int(conf.get("spark.sql.shuffle.partitions")), -(-df.count() // PARTITION_ROWS))
    conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", parts)
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", PARTITION_SIZE)
    conf.set("spark.sql.files.maxPartitionBytes", PARTITION_SIZE)  # what a task reads, it may also hold to find copies
    conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", PARTITION_SIZE)
    conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be inspected with the OS."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_local(path: str) -> bool:
    """Whether a path lies on this machine's disk. A path without a scheme belongs to the
    cluster's default file system."""
    if path.startswith("file:"):
        return True
    if "://" in path:
        return False
    context = SparkContext._active_spark_context
    default = context._jsc.hadoopConfiguration().get("fs.defaultFS") if context else None
    return (default or "file:///").startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    if is_local(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    The package is zipped into the checkpoint root and added with ``addPyFile``, which
    distributes it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tidepool_shipped", False):
        return
    import zipfile
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{checkpoint_root(spark)}/code-{uuid.uuid4().hex[:8]}/tidepool.zip"
    local = local_path(target)
    if is_local(target):
        os.makedirs(os.path.dirname(local), exist_ok=True)
        build = local
    else:
        build = os.path.join(tempfile.mkdtemp(prefix="tidepool-code-"), "tidepool.zip")
    with zipfile.ZipFile(build, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(build)
    sc._tidepool_shipped = True
