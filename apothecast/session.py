"""Spark session creation, configuration and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BLOCK_ROWS = "spark.apothecast.blockRows"
BROADCAST_BYTES = "spark.apothecast.broadcastBytes"
TREE_PARTITION_ROWS = "spark.apothecast.treePartitionRows"

_SIZE_DEFAULTS = {
    BLOCK_ROWS: 65_536,
    BROADCAST_BYTES: 64 * 1024 * 1024,
    TREE_PARTITION_ROWS: 32_768,
}

_RUNTIME_DEFAULTS = {
    # The JVM lowercases by the same Unicode rules as ICU, which takes seconds to build its tables on each new executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The JVM won't JIT-compile methods above this size, and codegen for a stage matching many keywords can exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each Arrow batch has several copies off-heap and in Python, so cap its size in case of long text values.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streams accept arbitrarily late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("apothecast").config(
        map={**_STARTUP_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the library's runtime defaults without overriding explicitly configured values."""
    defaults = dict(_RUNTIME_DEFAULTS)
    if is_single_machine(spark):
        # Streams keep one state store per shuffle partition, and Spark's default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_size_setting(spark: SparkSession, key: str) -> int:
    """Return a size limit from the session config, falling back to the library default."""
    return int(spark.conf.get(key, str(_SIZE_DEFAULTS[key])))


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Any]], max_workers: int = 4
) -> list[Any]:
    """Run independent Spark jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
