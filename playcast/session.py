"""Spark sessions with the settings that the jobs are tuned for."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Static settings that must be set at session creation.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A training run generates more classes than the default cache holds, and evicted classes lose their JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Settings that can be applied to a running session. They affect performance only, never results.
RUNTIME_SETTINGS = {
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which the cleaning rules exceed in whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A batch of wide rows is held off-heap twice: by the executor and by its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A tracking row takes about 14 bytes in Parquet but 200 in the hash table of the task that scans and aggregates it.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Shuffled plays take over ten times their compressed size while they are pivoted, sorted and joined.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_SETTINGS`` without overriding values already set on the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def query(build: Query) -> Query:
    """Decorate a query entry point so that the runtime settings are applied before its plan is built."""

    @wraps(build)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return build(apply_runtime_settings(spark), data_dir)

    return wrapper


@contextmanager
def dropping_used_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, for loops that never reuse shuffle output."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def writing_unsorted(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily enable concurrent writers, so tasks can write to a few partition directories without sorting."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(key)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(key, folders + 1)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``settings`` or from spark-submit."""
    builder = SparkSession.builder.appName("playcast").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_runtime_settings(builder.getOrCreate())


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        # Loopback TCP can drop packets when large Arrow batches fill a worker's socket in both directions.
        "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    }
    return get_or_create_session({**local_settings, **(settings or {})})
