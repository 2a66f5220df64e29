"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _FORCE_SKEW_JOIN_KEY: "true",
    # Spark detects skew from shuffle block sizes. By default it averages them above 2,000 partitions,
    # and large compression blocks would hide skew by compressing duplicate rows to almost nothing.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.io.compression.lz4.blockSize": "4k",
    # Prefer shuffled hash join to sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A long-running stream would otherwise accumulate checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads repeat the same scans and joins across many plans, so let those plans reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "starloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def allow_skew_splitting(spark: SparkSession) -> None:
    """Enable skew join optimization even when it introduces an extra shuffle.

    An explicitly configured value is never overridden.
    """
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure in input order.
    """
    with ThreadPoolExecutor() as pool:
        # Each action gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
