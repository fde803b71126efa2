"""Jobs that replay an archived table through a streaming job, with a stop and restart halfway.

Each job returns the streaming output for the full table. Rerunning with the same `target` is
idempotent: the replay resumes where it stopped and processes only new rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.sources.inputs import read_extract_lines, read_feed
from blotter.sources.namespace import Namespace
from blotter.streaming import ingest, monitors
from blotter.streaming.runtime import replay
from blotter.streaming.warehouse_load import WarehouseStream
from blotter.warehouse.dimensions import REPORT_DIMENSIONS, NATURAL_KEYS
from blotter.warehouse.star import Star, Warehouse


def stream_extract_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the CSV extracts to a raw table exactly once and return the per-file audit."""
    namespace = Namespace.at(spark, target)
    start = partial(ingest.start_line_ingest, namespace=namespace)
    replay(read_extract_lines(spark, data_dir), "line_id", namespace, start)
    return ingest.file_audit(namespace)


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed into a copy of the stored star schema and return the new fact rows."""
    warehouse = Warehouse.at(spark, target)
    if not warehouse.is_built():
        warehouse.replace(Star.from_inputs(spark, data_dir))
    job = WarehouseStream(warehouse)
    replay(read_feed(spark, data_dir), "load_seq", warehouse.namespace, job.start)
    return (
        job.added()
        .view(*REPORT_DIMENSIONS)
        .select("dr_no", *NATURAL_KEYS, "age_group_key")
    )


def stream_capacity_gaps(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update monthly counts and capacity gaps per division from the feed."""
    return _replay_monitor(
        spark, data_dir, target, monitors.start_capacity_gaps, monitors.CAPACITY_GAPS
    )


def stream_weapon_rate_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Monitor each division's weapon rate over sliding four-week windows of the feed."""
    start = monitors.start_weapon_rate_windows
    return _replay_monitor(spark, data_dir, target, start, monitors.WEAPON_RATE_WINDOWS)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count duplicates and data quality faults per entry date to detect feed degradation."""
    return _replay_monitor(
        spark, data_dir, target, monitors.start_daily_quality, monitors.DAILY_QUALITY
    )


def stream_description_drift(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Detect drift between the stored dimension descriptions and those in the feed."""
    dimensions = Star.from_inputs(spark, data_dir).dimensions
    start = partial(
        monitors.start_description_drift, read_dimensions=lambda: dimensions
    )
    return _replay_monitor(spark, data_dir, target, start, monitors.DESCRIPTION_DRIFT)


def _replay_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    start: Callable[..., StreamingQuery],
    table: str,
) -> DataFrame:
    namespace = Namespace.at(spark, target)
    replay(
        read_feed(spark, data_dir),
        "load_seq",
        namespace,
        partial(start, namespace=namespace),
    )
    return spark.read.parquet(namespace.path(table))
