"""Jobs that ingest reports and export tables."""

from pyspark.sql import DataFrame, SparkSession

from blotter import schemas
from blotter.dashboard import refresh_dashboard
from blotter.sources import extracts
from blotter.sources.inputs import read_extract_lines, read_feed, read_raw
from blotter.sources.namespace import Namespace, conform_to_schema
from blotter.warehouse.dimensions import REPORT_DIMENSIONS
from blotter.warehouse.star import Star


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table's 23 report columns, cast to their declared types."""
    return conform_to_schema(read_raw(spark, data_dir), schemas.REPORT)


def table_write(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the feed using the raw table's schema and return the written table."""
    feed_df = conform_to_schema(read_feed(spark, data_dir), schemas.RAW)
    return Namespace.at(spark, target).write("delivered_reports", feed_df)


def raw_extract_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CSV extracts into a typed raw table and quarantine malformed lines."""
    raw_df, _ = extracts.load_extract(
        read_extract_lines(spark, data_dir), Namespace.at(spark, target)
    )
    return conform_to_schema(raw_df, schemas.REPORT)


def extract_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine CSV lines that violate the raw schema, with a rejection reason for the sender."""
    _, rejected_df = extracts.parse_lines(read_extract_lines(spark, data_dir))
    return Namespace.at(spark, target).write(extracts.QUARANTINE_TABLE, rejected_df)


def star_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the stored star schema to CSV and return a denormalized view of the exported files."""
    exported_star = Star.from_inputs(spark, data_dir).export_csv(
        Namespace.at(spark, target)
    )
    label_cols = (
        "date_occ",
        "area_name",
        "crm_cd_desc",
        "premis_desc",
        "weapon_desc",
        "status",
    )
    measure_cols = ("vict_age", "vict_sex", "lat", "lon")
    return exported_star.view(*REPORT_DIMENSIONS).select(
        "dr_no", *label_cols, *measure_cols
    )


def extract_to_dashboard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load CSV extracts into a validated warehouse and export the yearly division scorecard."""
    return refresh_dashboard(
        read_extract_lines(spark, data_dir), Namespace.at(spark, target)
    )
