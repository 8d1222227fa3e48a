"""Helpers for configuring a SparkSession and running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only improve performance; they do not affect results.
RUNTIME_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, and codegen for wide feature rows exceeds it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Merge session windows before the shuffle to avoid sending every row of a hot key to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
STARTUP_SETTINGS = {
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A feature build generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. By default, ``spark-submit`` sets the master."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    return apply_runtime_settings(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply any recommended runtime settings that are not already set, and return the session."""
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def overriding(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], limit: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
