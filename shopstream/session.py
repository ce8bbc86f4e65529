"""Session settings and shared work locations.

All jobs work in UTC: calendar months, days and hours are UTC ones, and JSON
event times without a zone are read as UTC. Jobs that write intermediate or
result tables put them under the cluster's shared checkpoint folder, read from
the session, so that they survive the loss of any executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and let adaptive execution re-plan joins and skew."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A JSON object may repeat a key; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the SparkContext (set through ``spark.checkpoint.dir`` or
    ``setCheckpointDir``). Raises when the session has none, since a
    machine-local fallback would not survive executor loss.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared location")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/shopstream/{label}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, label: str, subject: str) -> str:
    """The folder in which all runs of one job on one ``subject``, such as a folder of tables,
    keep what later runs must know. It outlives the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    name = uuid.uuid5(uuid.NAMESPACE_URL, subject.rstrip("/")).hex
    return f"{root.rstrip('/')}/shopstream/{label}/{name}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files when the query ends, not at some later
    garbage collection, so that the steps of a long job don't pile them up on disk."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on any storage that Spark reads."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(jvm_path) and files.getFileStatus(jvm_path).isDirectory()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (through Hadoop's file system, so any
    shared storage works). Only for folders from ``new_work_dir`` in this run."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
