"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each export file is passed to Python as a single value, so cap Arrow batches by bytes as well as by rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    # Streaming state has no TTL, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs run many short queries, so cache their generated code and skip call site capture.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; without ``master``, spark-submit decides where it runs."""
    builder = SparkSession.builder.appName("kinledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Cap listing parallelism: an export has many small folders, and by default Spark starts a task for each one.
    if not spark.sparkContext.getConf().contains(_LISTING_TASKS):
        spark.conf.set(_LISTING_TASKS, shuffle_partitions(spark))
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[Result](*jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs in a thread pool so that small jobs do not leave cores idle; return their results."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def map_concurrently[Item, Result](
    items: Iterable[Item], job: Callable[[Item], Result]
) -> list[Result]:
    """Apply ``job`` to each item using :func:`run_concurrently`."""
    return run_concurrently(*(partial(job, item) for item in items))
