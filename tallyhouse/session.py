"""Spark session setup and shared storage for intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Static configs, which can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches rerun plans that generate more classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only if the cluster or the caller has not set a value.
SUGGESTED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with the same key compress well, so byte size understates the work in a skewed partition.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Splitting a skewed join key is worth an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``.

    Query results do not depend on these settings, so any other session also works.
    """
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in SUGGESTED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that all consumers see the same rows."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a scratch directory that lasts for the session, and read it back.

    A checkpoint inherits its plan's size estimate, which multiplies with every join, whereas
    files give the planner an accurate size. Use this for DataFrames that Spark should broadcast
    if they turn out to be small enough.
    """
    return IterationCheckpointer().advance(df)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop to the shared directory, keeping only the latest."""

    def __init__(self, partition_by: Sequence[str] = ()):
        self._partition_by = list(partition_by) or None
        self._written: JavaObject | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the previous checkpoint, which must not be read again."""
        spark = df.sparkSession
        staging_dir = new_scratch_dir(spark, "stage")
        df.write.parquet(
            staging_dir, mode="errorifexists", partitionBy=self._partition_by
        )
        fs, hadoop_path = resolve_hadoop_path(spark, staging_dir)
        fs.deleteOnExit(hadoop_path)
        if self._written is not None:
            fs.delete(self._written, True)
        self._written = hadoop_path
        return spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in this context as soon as it completes.

    Shuffle files otherwise accumulate on executor disks until the next garbage collection. Use
    this for actions whose results are materialized, since their shuffle output is never reused.
    """
    with session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield


@contextmanager
def session_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring its previous value on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
