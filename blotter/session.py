"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; the library runs on any session.
SETTINGS = {
    # Clean up unreferenced checkpoints, which long-running streams would otherwise accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A warehouse load compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unattended jobs don't need the Spark UI; the event log has the same metrics.
    "spark.ui.enabled": "false",
}


def start_session(
    app_name: str = "blotter", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and any `overrides`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=SETTINGS | dict(overrides or {})).getOrCreate()


def get_setting_in_bytes(spark: SparkSession, config_key: str) -> int:
    """Read a size setting, such as `64m`, from the session and convert it to bytes."""
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    return java_utils.byteStringAsBytes(spark.conf.get(config_key))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    This lets the short final stages of one step overlap with the scans of another. All steps
    finish before the first failure is raised, so no write is left running.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply `func` concurrently to a small number of items, such as the star schema's tables."""
    steps = {item: partial(func, item) for item in items}
    return dict(zip(steps, run_concurrently(spark, *steps.values())))
