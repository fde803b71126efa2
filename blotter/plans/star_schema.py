"""Jobs that build all or part of the star schema, or query a stored one."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from blotter import schemas
from blotter.analytics.incidents import Incidents
from blotter.analytics.reports import age_band_usage
from blotter.errors import SimulatedFailure
from blotter.functions.places import has_valid_coordinates
from blotter.operators import numbering
from blotter.quality.integrity import summarize_key_usage
from blotter.sources.inputs import read_raw
from blotter.sources.namespace import Namespace
from blotter.warehouse import bridge
from blotter.warehouse.build import Stage, build_warehouse
from blotter.warehouse.dimensions import (
    AGE_GROUP,
    AREA,
    CODED_DIMENSIONS,
    CRIME,
    DATE,
    DIMENSIONS,
    REPORT_DIMENSIONS,
    NATURAL_KEYS,
    PREMIS,
    STATUS,
    WEAPON,
    Dimension,
    build_dimension,
)
from blotter.warehouse.fact import recluster_stored_facts, resolve_keys
from blotter.warehouse.star import Star, Warehouse


def dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the date dimension: one row per incident date, without filling gaps."""
    return _store_dimension(spark, data_dir, target, DATE)


def dim_area(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the area dimension: each distinct combination of area number, name and district."""
    return _store_dimension(spark, data_dir, target, AREA)


def dim_crime(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the offence dimension: each code with its most frequent description."""
    return _store_dimension(spark, data_dir, target, CRIME)


def dim_premis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the premise dimension: each code with its most frequent description."""
    return _store_dimension(spark, data_dir, target, PREMIS)


def dim_weapon(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the weapon dimension: each code with its most frequent description."""
    return _store_dimension(spark, data_dir, target, WEAPON)


def dim_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the status dimension: each normalized code with its most frequent description."""
    return _store_dimension(spark, data_dir, target, STATUS)


def age_band_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the age dimension and count the incidents in each band."""
    bands = _store_dimension(spark, data_dir, target, AGE_GROUP)
    return age_band_usage(Incidents.from_reports(read_raw(spark, data_dir)), bands)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to locations, a dimension that grows with the data."""
    locations = (
        read_raw(spark, data_dir)
        .where(has_valid_coordinates())
        .select("lat", "lon")
        .distinct()
    )
    return numbering.assign_surrogate_keys(locations, ["lat", "lon"], "location_key")


def warehouse_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the full star schema from the raw table and return the post-load check results."""
    return build_warehouse(read_raw(spark, data_dir), Warehouse.at(spark, target))


def fact_crime(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the star schema and return each fact row with its dimensions' natural keys."""
    warehouse = Warehouse.at(spark, target)
    build_warehouse(read_raw(spark, data_dir), warehouse)
    return (
        warehouse.read()
        .view(*REPORT_DIMENSIONS)
        .selectExpr(*schemas.FACT.names, *NATURAL_KEYS)
    )


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a scratch copy of the star schema and return table row counts before and after."""
    warehouse = Warehouse.at(spark, None)
    warehouse.replace(Star.from_inputs(spark, data_dir))
    counts_before = warehouse.read().table_sizes("rows_before")
    warehouse.reset()
    return counts_before.join(warehouse.read().table_sizes("rows_after"), "table_name")


def warehouse_rebuild_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted rebuild and a retry on a scratch copy of the stored star schema.

    Returns the final fact counts per year, division, offence and status.
    """

    def fail_before_fact_write(stage: Stage) -> None:
        if stage is Stage.DIMENSIONS_WRITTEN:
            raise SimulatedFailure

    raw = read_raw(spark, data_dir)
    warehouse = Warehouse.at(spark, None)
    warehouse.replace(Star.from_inputs(spark, data_dir))
    with suppress(SimulatedFailure):
        build_warehouse(raw, warehouse, on_stage=fail_before_fact_write)
    build_warehouse(raw, warehouse)
    counts = Incidents.from_star(warehouse.read()).count_by(
        "year", "division", "crm_cd", "status"
    )
    return counts.withColumnRenamed("incidents", "facts")


def fact_layout(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recluster the fact table for file skipping on key filters and summarize its key usage."""
    clustered_fact = recluster_stored_facts(Star.from_inputs(spark, data_dir).fact)
    return summarize_key_usage(
        Namespace.at(spark, target).write("arranged_fact", clustered_fact)
    )


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized reporting view: the fact table joined to all its dimensions."""
    attributes = [
        name for dimension in REPORT_DIMENSIONS for name in dimension.schema.names[1:]
    ]
    view = Star.from_inputs(spark, data_dir).view()
    return view.selectExpr(
        "dr_no", *attributes, "age_group_label", *schemas.CARRIED_COLUMNS
    )


def offence_bridge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a weighted bridge table linking facts to their primary and secondary offences."""
    bridge_df = bridge.build_offence_bridge(Star.from_inputs(spark, data_dir))
    return Namespace.at(spark, target).write(bridge.BRIDGE_TABLE, bridge_df)


def lookup_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all seven foreign keys for each raw row in the stored dimensions."""
    return _look_up_keys(spark, data_dir, *DIMENSIONS)


def lookup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw row's date key; null if the date is invalid or not in the dimension."""
    return _look_up_keys(spark, data_dir, DATE)


def lookup_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw row's area key; null unless number, name and district all match."""
    return _look_up_keys(spark, data_dir, AREA)


def lookup_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up offence, premise and weapon keys; missing codes map to the unknown member."""
    return _look_up_keys(spark, data_dir, *CODED_DIMENSIONS)


def lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw row's status key by its normalized code."""
    return _look_up_keys(spark, data_dir, STATUS)


def lookup_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw row's age band key; missing or invalid ages map to the unknown band."""
    return _look_up_keys(spark, data_dir, AGE_GROUP)


def _store_dimension(
    spark: SparkSession, data_dir: str, target: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.at(spark, target)
    warehouse.replace_dimensions(
        {dimension: build_dimension(dimension, read_raw(spark, data_dir))}
    )
    return warehouse.dimension(dimension)


def _look_up_keys(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> DataFrame:
    stored_dims = Star.from_inputs(spark, data_dir).dimensions
    resolved = resolve_keys(
        read_raw(spark, data_dir), {d: stored_dims[d] for d in dimensions}
    )
    return resolved.select(
        "load_seq", "dr_no", *(dimension.key for dimension in dimensions)
    )
