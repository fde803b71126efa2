"""Transform reports into fact rows and cluster them for storage."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions.ages import age_band_key
from blotter.functions.codes import normalize_code
from blotter.functions.dates import parse_date
from blotter.operators.dedupe import first_per_key
from blotter.operators.joins import with_dimension_key
from blotter.operators.key_ranges import KeyDistribution
from blotter.operators.layout import (
    compute_weighted_boundaries,
    tile_by_quantiles,
    tile_by_boundaries,
)
from blotter.session import run_concurrently
from blotter.sources.namespace import conform_to_schema
from blotter.warehouse.dimensions import (
    AGE_GROUP,
    AREA,
    CODED_DIMENSIONS,
    DATE,
    STATUS,
    Dimension,
)

LAYOUT_KEYS = ("date_key", "area_key")
FACTS_PER_FILE = 8_000_000
# Even a small fact table gets four date ranges by four area ranges, so filters can skip most files.
MIN_FILES = 16
# Approximate minimum rows per file for incremental loads, which would otherwise create many small files.
FACTS_PER_SMALL_FILE = 100_000
LAYOUT_SAMPLE_ROWS = 50_000


def select_first_versions(
    reports: DataFrame, *, wide: bool = False, spread: KeyDistribution | None = None
) -> DataFrame:
    """Deduplicate reports by `dr_no`, keeping the first-loaded version as authoritative.

    Set `wide` when keeping most columns of stored reports, and pass `spread` when the result will
    be written in key order; see `first_per_key`.
    """
    return first_per_key(reports, ["dr_no"], ["load_seq"], wide=wide, spread=spread)


def with_natural_keys(reports: DataFrame) -> DataFrame:
    """Normalize the natural key columns of reports to match the dimensions.

    `date_occ` is parsed as a date (null if invalid), `status` is normalized, and null codes are
    filled with the unknown member's code.
    """
    normalized = reports.withColumns(
        {"date_occ": parse_date("date_occ"), "status": normalize_code("status")}
    )
    return normalized.fillna(
        {dimension.code: dimension.unknown for dimension in (*CODED_DIMENSIONS, STATUS)}
    )


def resolve_keys(
    reports: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add the foreign key of each given dimension without dropping or duplicating rows.

    Only a missing code maps to the unknown member. A code, date or area with no match in its
    dimension gets a null key, so the integrity checks can detect it.
    """
    df = with_natural_keys(reports)
    for dimension, members in dimensions.items():
        if dimension is AGE_GROUP:
            df = df.withColumn(dimension.key, age_band_key("vict_age"))
        else:
            df = with_dimension_key(df, members, dimension.natural_key, dimension.key)
    return df


def build_fact_versions(
    reports: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Convert each report row to a fact row with its `load_seq`, narrow enough to shuffle cheaply."""
    return resolve_keys(reports, dimensions).selectExpr("load_seq", *schemas.FACT.names)


def cluster_full_load(
    facts: DataFrame,
    raw_row_count: int,
    key_counts: Mapping[Dimension, DataFrame],
    dimensions: Mapping[Dimension, DataFrame],
) -> DataFrame:
    """Cluster the facts of a full load by date and area for data skipping.

    `key_counts` maps both dimensions to their observed natural keys and `raw_rows` counts.
    """

    def compute_boundaries(dimension: Dimension, num_ranges: int) -> list[float]:
        members = dimensions[dimension]
        key = dimension.key
        keyed_counts = with_dimension_key(
            key_counts[dimension], members, dimension.natural_key, key
        )
        counts = keyed_counts.groupBy(key).agg(F.sum("raw_rows").alias("raw_rows"))
        return compute_weighted_boundaries(counts, key, "raw_rows", num_ranges)

    def compute_grid_boundaries(n: int) -> list[list[float]]:
        return run_concurrently(
            facts.sparkSession,
            lambda: compute_boundaries(DATE, n),
            lambda: compute_boundaries(AREA, n),
        )

    return tile_by_boundaries(
        conform_to_schema(facts, schemas.FACT),
        LAYOUT_KEYS,
        "dr_no",
        _target_file_count(raw_row_count),
        compute_grid_boundaries,
    )


def cluster_increment(facts: DataFrame, row_count: int) -> DataFrame:
    """Cluster the `row_count` stored facts of one delivery by date and area."""
    num_files = min(_target_file_count(row_count), row_count // FACTS_PER_SMALL_FILE)
    return tile_by_quantiles(
        conform_to_schema(facts, schemas.FACT),
        LAYOUT_KEYS,
        "dr_no",
        num_files,
        _sample_for_layout(facts, row_count),
    )


def cluster_like(facts: DataFrame, reference: DataFrame) -> DataFrame:
    """Cluster facts by date and area, sampling a stored `reference` of similar size and distribution."""
    row_count = reference.count()
    sample = _sample_for_layout(reference, row_count)
    return tile_by_quantiles(
        conform_to_schema(facts, schemas.FACT),
        LAYOUT_KEYS,
        "dr_no",
        _target_file_count(row_count),
        sample,
    )


def recluster_stored_facts(facts: DataFrame) -> DataFrame:
    """Recluster facts read from Parquet by date and area, allowing any number of duplicate rows."""
    row_count = facts.count()
    indexed = facts.selectExpr(*schemas.FACT.names, "_metadata.row_index AS _row")
    return tile_by_quantiles(
        indexed,
        LAYOUT_KEYS,
        "_row",
        _target_file_count(row_count),
        _sample_for_layout(indexed, row_count),
    ).drop("_row")


def _target_file_count(row_count: int) -> int:
    return max(MIN_FILES, math.ceil(row_count / FACTS_PER_FILE))


def _sample_for_layout(df: DataFrame, row_count: int) -> DataFrame:
    """Sample rows to estimate the key distribution. The sample affects only file boundaries."""
    return df.sample(LAYOUT_SAMPLE_ROWS / max(row_count, LAYOUT_SAMPLE_ROWS), seed=0)
