"""Spark session helpers for configuration, size estimation and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Input arrives as many small files. With the default open cost, a task would read only 32 of them.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}
_QUERY_DEFAULTS = {
    **SMALL_FILE_SETTINGS,
    # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so Spark should split a stage's code rather than exceed this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A load has more distinct stages than the default 100 cache entries, and a stream reruns them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression costs several calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, _QUERY_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for config keys that are not already set, and unset them on exit."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame. For a scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to improve cluster utilization.

    Wait for all of them, then return their results in order or raise the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
