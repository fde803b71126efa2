"""Table maintenance jobs: incremental loads and upserts from the feed, repair and compaction."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas
from blotter.errors import SimulatedFailure
from blotter.sources.archive import DeliveryArchive
from blotter.sources.inputs import read_feed, read_raw
from blotter.sources.namespace import Namespace, conform_to_schema
from blotter.warehouse import incremental, revisions
from blotter.warehouse.corrections import CurrentReports
from blotter.warehouse.dimensions import (
    AGE_GROUP,
    CODED_DIMENSIONS,
    union_coded_dimensions,
)
from blotter.warehouse.repair import repair_star
from blotter.warehouse.star import Star, Warehouse
from blotter.warehouse.summary import MonthlySummary, compare_summaries

# Columns sufficient to distinguish the versions of a report.
VERSION_COLUMNS = (
    "load_seq",
    "date_occ",
    "rpt_dist_no",
    "crm_cd",
    "weapon_used_cd",
    "status",
    "vict_age",
)


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the feed twice into a copy of the stored star schema and count rows added per load."""
    feed_df = read_feed(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    warehouse.replace(Star.from_inputs(spark, data_dir))
    counts_df = warehouse.read().table_sizes("rows_before")
    for count_col in ("rows_between", "rows_after"):
        incremental.load_delivery(feed_df, warehouse)
        counts_df = counts_df.join(
            warehouse.read().table_sizes(count_col), "table_name"
        )
    return counts_df.where(F.col("table_name") != AGE_GROUP.table).selectExpr(
        "table_name",
        "rows_before",
        "rows_between - rows_before AS rows_added",
        "rows_after",
        "rows_after - rows_between AS rows_added_again",
    )


def dimension_extend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add the feed's new codes to copies of the coded dimensions, and list all their members."""
    stored_dims = Star.from_inputs(spark, data_dir).dimensions
    warehouse = Warehouse.at(spark, target)
    warehouse.replace_dimensions(
        {dimension: stored_dims[dimension] for dimension in CODED_DIMENSIONS}
    )
    reports_df = read_feed(spark, data_dir).where("dr_no IS NOT NULL")
    incremental.extend_dimensions(reports_df, warehouse, CODED_DIMENSIONS)
    before_df = union_coded_dimensions(stored_dims).selectExpr(
        "dimension", "member_key", "member_key AS stored_key"
    )
    after_df = union_coded_dimensions(
        {dimension: warehouse.dimension(dimension) for dimension in CODED_DIMENSIONS}
    )
    members_df = after_df.join(before_df, ["dimension", "member_key"], "left")
    return members_df.select(
        "dimension", "code", "stored_key", "member_key", "description"
    )


def insert_if_absent(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load deduplicated raw reports, then insert new feed reports twice to show idempotency."""
    namespace = Namespace.at(spark, target)
    raw_df = read_raw(spark, data_dir).withColumn("added", F.lit(False))
    feed_df = conform_to_schema(read_feed(spark, data_dir), schemas.RAW).withColumn(
        "added", F.lit(True)
    )
    for batch_df in (raw_df, feed_df, feed_df):
        incremental.insert_if_absent(namespace, "reports", batch_df, "dr_no")
    return namespace.read("reports", raw_df.schema).select(
        "dr_no", "added", *VERSION_COLUMNS
    )


def report_corrections_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load deduplicated raw reports, then upsert the latest version of each report in the feed."""
    reports = CurrentReports(Namespace.at(spark, target))
    reports.create_if_absent(read_raw(spark, data_dir))
    reports.merge(read_feed(spark, data_dir))
    return reports.read().select("dr_no", "action", *VERSION_COLUMNS)


def monthly_summary_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly division counts, apply the feed twice, and compare counts before and after."""
    feed_df = read_feed(spark, data_dir)
    summary = MonthlySummary(Namespace.at(spark, target))
    before_df = summary.create_if_absent(read_raw(spark, data_dir))
    summary.refresh(feed_df)
    return compare_summaries(before_df, summary.refresh(feed_df))


def status_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the status history of each report in the feed, with validity periods."""
    history_df = revisions.build_status_history(read_feed(spark, data_dir))
    return Namespace.at(spark, target).write("status_history", history_df)


def star_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fix duplicates, orphans and age bands in a copy of the star schema; return the fact table."""
    warehouse = Warehouse.at(spark, target)
    repair_star(Star.from_inputs(spark, data_dir), warehouse)
    return warehouse.read().fact


def delivery_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a temporary archive of the feed's daily loads, retrying after a simulated failure."""
    archive = DeliveryArchive(Namespace.at(spark, None))
    archive.add(read_feed(spark, data_dir))
    with suppress(SimulatedFailure):
        archive.compact(before_switch=_raise_planned_stop)
    archive.compact()
    return archive.read()


def _raise_planned_stop() -> None:
    raise SimulatedFailure
