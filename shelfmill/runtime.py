"""Spark runtime helpers for shared scratch space, checkpointing and size estimation."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"
RESULTS_DIR_CONF = "spark.shelfmill.results.dir"

# Minimum on-disk bytes per task to justify the cost of a shuffle, assuming every byte is parsed.
_MIN_BYTES_PER_TASK = 128 * 1024


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def get_application_dir(spark: SparkSession, name: str) -> str:
    """Return a shared path for ``name`` that is stable for the lifetime of the application."""
    return (
        f"{get_shared_dir(spark)}/shelfmill-{spark.sparkContext.applicationId}/{name}"
    )


def get_results_dir(spark: SparkSession, name: str) -> str:
    """Return the output directory for query ``name``, where each run replaces the previous tables.

    The directory is under ``spark.shelfmill.results.dir``. If that is unset, results last only as
    long as the application's scratch space.
    """
    results_root = spark.conf.get(RESULTS_DIR_CONF, None)
    return (
        f"{results_root.rstrip('/')}/{name}"
        if results_root
        else get_application_dir(spark, name)
    )


def new_temp_dir(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return get_application_dir(spark, f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    # SparkContext reads the setting only at startup, but it may be set on the session later.
    if (
        f"{posixpath.normpath(urlsplit(shared_dir).path)}/"
        not in f"{sc.getCheckpointDir()}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet and read it back.

    Use instead of :func:`materialize` for large or wide rows: the output is compact and supports
    column pruning. It goes to a new directory that is removed when the application exits.
    """
    spark = df.sparkSession
    temp_dir = new_temp_dir(spark, name)
    df.write.parquet(temp_dir, compression="zstd")
    hadoop_path, fs = get_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(temp_dir)


def get_hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for any path that Spark can write to."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with a file system scheme and an absolute path."""
    hadoop_path, fs = get_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings``. Its reads retain them in any downstream plan."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for actions that run inside the ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""

    def run(action: Callable[[], Any]) -> Any:
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        # Each wrapper holds its own copy of the job properties, which threads must not share.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), action)
            for action in actions
        ]
        return [future.result() for future in futures]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be high when statistics are missing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files to parallelize expensive parsing.

    Markup and JSON compress so well that a single file split can take minutes to parse. Larger
    inputs already have enough splits and are returned without a shuffle.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    if size_bytes > spark._jconf.filesMaxPartitionBytes():
        return df
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions)
        if 0 < len(df.inputFiles()) < num_partitions
        else df
    )


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Coalesce partitions before an aggregation that produces large partial results.

    A sketch or model is merged from one partial result per task. Coalescing bounds the task count
    by cluster size rather than table size, without a shuffle.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    )
