"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, each stream starts new Python workers and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Writing several tables concurrently exceeds the default cache size of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SQL_DEFAULTS = {
    # Keep the last value of a duplicate JSON key; Spark would otherwise reject the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM does not JIT-compile larger methods, which tables of 50 to 100 columns generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Optimize skewed joins even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Preserve parallelism for small increments, which can still be expensive (e.g. a file per day).
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Several copies of each Arrow batch are held off-heap, and long strings fill the 64 MB default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "sluicebox",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply SQL_DEFAULTS to a session without overriding explicitly set values."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently and return the results in input order.

    Writing several tables sequentially would leave the cluster underutilized during each write's
    final tasks and commit.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
