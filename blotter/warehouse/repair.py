"""Build a repaired copy of a star schema whose constraints were never enforced."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import schemas
from blotter.errors import LiveWarehouseError
from blotter.functions.ages import age_band_key
from blotter.operators.dedupe import first_per_key
from blotter.operators.frames import empty_dataframe
from blotter.operators.joins import (
    broadcast_if_small,
    coalesce_if_small,
    prepare_lookup_table,
)
from blotter.session import map_concurrently, run_concurrently
from blotter.sources.scratch import materialize
from blotter.warehouse.dimensions import (
    AGE_GROUP,
    REPORT_DIMENSIONS,
    Dimension,
    build_age_dimension,
    extract_members,
    build_new_members,
)
from blotter.warehouse.fact import cluster_like
from blotter.warehouse.star import Star, Warehouse

SUSPECT_FACTS_TABLE = "doubtful_facts"


def repair_star(source: Star, warehouse: Warehouse) -> None:
    """Write a copy of `source` that passes all integrity checks to a warehouse that isn't built yet.

    Duplicate members keep their lowest surrogate key, and missing unknown members are restored.
    Null or orphaned foreign keys map to the unknown member, or to null for dates and areas. Age
    bands are recomputed from the ages. Facts are deduplicated by `dr_no`, keeping the row with the
    fewest repairs and breaking ties by its columns in ascending order. All facts with a duplicate
    or null `dr_no` are saved unmodified in `audit/doubtful_facts`.
    """
    if warehouse.is_built():
        raise LiveWarehouseError(
            f"{warehouse.namespace.root} holds a warehouse already"
        )
    spark = warehouse.spark
    repaired_dimensions, _ = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark,
            REPORT_DIMENSIONS,
            lambda d: _repair_dimension(d, source.dimensions[d]),
        ),
        lambda: warehouse.audit.write(
            SUSPECT_FACTS_TABLE, _find_suspect_facts(source.fact)
        ),
    )
    with warehouse.rebuilding():
        warehouse.replace_dimensions(
            repaired_dimensions | {AGE_GROUP: build_age_dimension(spark)}
        )
        candidates = _remap_fact_keys(source, warehouse.dimensions())
        order_by = ["repairs", *map(F.asc_nulls_last, schemas.FACT.names[1:])]
        facts = first_per_key(candidates, ["dr_no"], order_by)
        warehouse.replace_fact(cluster_like(facts, source.fact))


def _repair_dimension(dimension: Dimension, existing: DataFrame) -> DataFrame:
    members = first_per_key(
        coalesce_if_small(existing), dimension.natural_key, [dimension.key]
    )
    if dimension.unknown is None:
        return members
    unknown_member = extract_members(
        dimension, empty_dataframe(existing.sparkSession, schemas.REPORT)
    )
    return members.unionByName(build_new_members(dimension, existing, unknown_member))


def _remap_fact_keys(
    source: Star, repaired_dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the facts that have a `dr_no`, with foreign keys repaired and changes counted in `repairs`."""
    facts = source.fact.where("dr_no IS NOT NULL")
    repaired_keys = {AGE_GROUP.key: age_band_key("vict_age")}
    for dimension in REPORT_DIMENSIONS:
        canonical_column = f"surviving_{dimension.key}"
        key_mapping = _map_to_canonical_keys(
            dimension, source.dimensions[dimension], canonical_column
        )
        facts = facts.join(key_mapping, dimension.key, "left")
        unknown_member = repaired_dimensions[dimension].where(
            F.col(dimension.code) == F.lit(dimension.unknown)
        )
        repaired_keys[dimension.key] = F.coalesce(
            canonical_column, unknown_member.select(dimension.key).scalar()
        )
    repair_count = sum(
        (~F.equal_null(key, repaired)).cast("int")
        for key, repaired in repaired_keys.items()
    )
    return facts.withColumns(repaired_keys | {"repairs": repair_count})


def _map_to_canonical_keys(
    dimension: Dimension, existing: DataFrame, output_column: str
) -> DataFrame:
    """Map each surrogate key to the lowest one with the same natural key, as `output_column`."""
    min_key = F.min(dimension.key).over(Window.partitionBy(*dimension.natural_key))
    return prepare_lookup_table(
        existing,
        lambda members: members.select(dimension.key, min_key.alias(output_column)),
    )


def _find_suspect_facts(fact: DataFrame) -> DataFrame:
    duplicate_keys = materialize(
        fact.groupBy("dr_no").count().where("count > 1").select("dr_no")
    )
    duplicate_facts = fact.join(
        broadcast_if_small(duplicate_keys), "dr_no", "left_semi"
    )
    return duplicate_facts.unionByName(fact.where("dr_no IS NULL"))
