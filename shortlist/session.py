"""Helpers to build a Spark session, inspect its limits and run jobs concurrently.

The library works with any session; the one built here is for the CLI and tests.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The first-level hash map only adds overhead for long, high-cardinality string keys.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative fitting repeat their plans. Cached generated code stays JIT-optimized.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "shortlist", local_cores: int | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or on ``local_cores`` threads."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", "8g")
        )
    return builder.getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process (local mode), as in tests and demos."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to make use of idle cores.

    Returns the results in input order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
