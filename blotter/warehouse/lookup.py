"""Sorted copies of the fact table that serve as secondary indexes for lookups."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import schemas
from blotter.errors import RefusedInputError
from blotter.functions.columns import all_of
from blotter.operators.joins import semi_join_keys
from blotter.operators.key_ranges import (
    cluster_by_key,
    prune_to_delivery_keys,
    filter_by_key_ranges,
)
from blotter.session import map_concurrently
from blotter.sources.namespace import Namespace, conform_to_schema
from blotter.warehouse.dimensions import AGE_GROUP, CODED_DIMENSIONS, STATUS, Dimension

# Maps dimension column names to the values to filter on.
Selection = Mapping[str, Collection]

DRILL_DIMENSIONS = (*CODED_DIMENSIONS, STATUS, AGE_GROUP)


def store_by_report_number(fact: DataFrame, namespace: Namespace) -> None:
    """Write a copy of the fact table sorted by `dr_no`, including duplicates and nulls."""
    _store_sorted(fact, namespace, "dr_no")


def look_up_reports(namespace: Namespace, report_numbers: DataFrame) -> DataFrame:
    """Return the stored rows for each requested non-null `dr_no`, or one row with `found` set to false."""
    lookup_keys = report_numbers.where("dr_no IS NOT NULL").select("dr_no")
    candidates = prune_to_delivery_keys(
        _read_sorted(namespace, "dr_no"), lookup_keys, "dr_no"
    )
    found = semi_join_keys(candidates, lookup_keys, "dr_no").withColumn(
        "found", F.lit(True)
    )
    missing = lookup_keys.subtract(candidates.select("dr_no").distinct()).withColumn(
        "found", F.lit(False)
    )
    return found.unionByName(missing, allowMissingColumns=True)


def store_for_drill_through(fact: DataFrame, namespace: Namespace) -> None:
    """Write a sorted copy of the fact table for each of the five keys that dashboards filter on.

    These keys have low cardinality, so with a single layout every file would contain all their values.
    """
    map_concurrently(
        namespace.spark,
        DRILL_DIMENSIONS,
        lambda d: _store_sorted(fact, namespace, d.key),
    )


def drill_through(
    namespace: Namespace,
    dimensions: Mapping[Dimension, DataFrame],
    selection: Selection,
) -> DataFrame:
    """Return the stored facts whose dimension members match every column filter in `selection`.

    Reads from the sorted copy with the fewest rows left after key-range pruning.
    """
    selected_members = {
        dimension.key: dimensions[dimension].where(all_of(conditions))
        for dimension in DRILL_DIMENSIONS
        if (conditions := _build_filter_conditions(dimension, selection))
    }
    filterable_columns = {
        name for dimension in DRILL_DIMENSIONS for name in dimension.schema.names
    }
    if not selection or not filterable_columns.issuperset(selection):
        raise RefusedInputError(
            f"select by any of {', '.join(sorted(filterable_columns))}"
        )

    scans = [
        filter_by_key_ranges(_read_sorted(namespace, key), members, key, bucket_bits=0)
        for key, members in selected_members.items()
    ]
    facts = min(scans, key=lambda scan: scan.count()) if len(scans) > 1 else scans[0]
    for key, members in selected_members.items():
        facts = semi_join_keys(facts, members, key)
    return facts.select(*schemas.FACT.names)


def _build_filter_conditions(
    dimension: Dimension, selection: Selection
) -> list[Column]:
    columns = dimension.schema.names
    return [
        F.col(name).isin(list(values))
        for name, values in selection.items()
        if name in columns
    ]


def _store_sorted(fact: DataFrame, namespace: Namespace, key: str) -> None:
    # Use a row ID as a tiebreaker so that a skewed key is split across files.
    indexed = conform_to_schema(fact, schemas.FACT).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    namespace.write(
        f"fact_by_{key}", cluster_by_key(indexed, key, "_place").drop("_place")
    )


def _read_sorted(namespace: Namespace, key: str) -> DataFrame:
    return namespace.read(f"fact_by_{key}", schemas.FACT)
