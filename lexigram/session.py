"""Spark session settings and shared working folders."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins at run time
# (broadcast when a side turns out small, split skewed partitions), which is
# how hot words such as punctuation tokens stay off a single task.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution turn a sort-merge join into a shuffled hash join
    # when every build-side partition is measured below this size: lookups
    # against count tables then skip sorting the (much larger) probe side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Tables partitioned by order are written without a sort when a task
    # holds rows of only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state (the de-duplication of repeated lines and probes) is
    # kept in RocksDB on local disk, backed by the checkpoint, rather than in
    # executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when Spark sends them to tasks.

    Python code that runs inside tasks (pandas UDFs, RDD functions) then
    needs only pandas, numpy and pyspark on the executors, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app_name: str = "lexigram",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session may
    fall back to a fresh temporary folder when that setting is absent; on a
    cluster a machine-local folder would not be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="lexigram-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


# The folders named inside each open ``temporary_tables`` block, innermost last.
_temporary: list[list[str]] = []


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder name for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/lexigram-runs/{job}-{uuid.uuid4().hex[:12]}"
    if _temporary:
        _temporary[-1].append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the stored tables and checkpoints of all jobs run in this block when it ends.

    Jobs return DataFrames that still read from these, so save or collect results
    inside the block.  Folders that the caller named are left alone.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's FileSystem so any URI works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename through Hadoop's FileSystem: atomic on HDFS and local disks.

    The parent folder of ``dst`` is created first if needed.
    """
    jvm = spark.sparkContext._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")
    return True


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table in a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
