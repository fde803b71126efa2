"""Data quality jobs for the raw table, feed and star schema. Failures are returned, not raised."""

from pyspark.sql import DataFrame, SparkSession

from blotter import schemas
from blotter.operators.frames import union_all
from blotter.quality import acceptance, integrity, reconciliation, screening
from blotter.sources.inputs import read_feed, read_raw
from blotter.sources.namespace import Namespace, conform_to_schema
from blotter.warehouse.dimensions import REPORT_DIMENSIONS
from blotter.warehouse.star import FACT_TABLE, Star


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, blank, distinct and overlong values for each report column in the raw table."""
    return screening.profile_columns(
        conform_to_schema(read_raw(spark, data_dir), schemas.REPORT)
    )


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with conflicting descriptions and return the two most frequent for each."""
    return screening.description_conflicts(read_raw(spark, data_dir))


def area_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt, misassigned and incomplete areas in the raw table and suggest corrections."""
    return screening.find_area_conflicts(read_raw(spark, data_dir))


def feed_preflight(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write violations for feed rows that can't be loaded or would get a null or unknown key."""
    violations_df = screening.find_report_faults(read_feed(spark, data_dir))
    return Namespace.at(spark, target).write("feed_faults", violations_df)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and fact row counts per area number, accounting for every skipped row."""
    return reconciliation.reconcile_row_counts_by_area(read_raw(spark, data_dir))


def skipped_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List later report versions dropped by the fact load and what they would have changed."""
    return reconciliation.skipped_versions(read_raw(spark, data_dir))


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored fact table with the raw table at the report level."""
    fact_df = Star.from_inputs(spark, data_dir).fact
    return reconciliation.reconcile_reports(read_raw(spark, data_dir), fact_df)


def warehouse_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each foreign key in the stored star schema for nulls, orphans and unknown members."""
    return integrity.validate_keys(Star.from_inputs(spark, data_dir))


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the null count for each foreign key in the stored fact table."""
    return integrity.count_null_keys(Star.from_inputs(spark, data_dir).fact)


def check_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that reference each unknown member in the stored star schema."""
    return integrity.count_unknown_member_usage(Star.from_inputs(spark, data_dir))


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the stored fact table with no matching dimension member."""
    return integrity.find_orphan_keys(Star.from_inputs(spark, data_dir))


def check_age_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that stored fact rows have the correct age band for the victim's age."""
    return integrity.compare_age_bands(Star.from_inputs(spark, data_dir).fact)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored star schema's primary and natural keys for duplicates and nulls."""
    star = Star.from_inputs(spark, data_dir)
    checks = [
        integrity.unique_key_faults("prior_fact", star.fact, {"primary": ["dr_no"]})
    ]
    for dimension in REPORT_DIMENSIONS:
        keys = {"primary": [dimension.key], "natural": dimension.natural_key}
        members_df = star.dimensions[dimension]
        checks.append(
            integrity.unique_key_faults(f"prior_{dimension.table}", members_df, keys)
        )
    return union_all(checks)


def warehouse_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run acceptance checks on the stored star schema: constraints and raw table reconciliation."""
    names = {FACT_TABLE: "prior_fact"} | {
        d.table: f"prior_{d.table}" for d in REPORT_DIMENSIONS
    }
    star = Star.from_inputs(spark, data_dir)
    return acceptance.run_acceptance_checks(
        star, read_raw(spark, data_dir), table_names=names
    )
