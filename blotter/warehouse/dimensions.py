"""Definitions of the seven dimensions, and functions that derive their members from reports."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import schemas
from blotter.functions.ages import AGE_BANDS, UNKNOWN_AGE
from blotter.functions.codes import (
    UNKNOWN_CODE,
    UNKNOWN_LABEL,
    UNKNOWN_STATUS,
    normalize_code,
)
from blotter.functions.columns import with_pushdown_barrier
from blotter.functions.dates import date_parts, parse_date
from blotter.operators.frames import literal_dataframe, union_all
from blotter.operators.joins import coalesce_if_small
from blotter.operators.members import (
    count_value_frequencies,
    select_distinct_members,
    filter_not_null,
    select_top_values,
    find_missing_members,
    with_unknown_member,
)
from blotter.operators.numbering import assign_surrogate_keys
from blotter.sources.namespace import conform_to_schema


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table definition. `unknown` is the natural key of its unknown member, if any."""

    name: str
    schema: StructType
    natural_key: tuple[str, ...]
    description: str | None = None
    unknown: int | str | None = None

    @property
    def table(self) -> str:
        """The table's name in the warehouse."""
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The surrogate key column, which has the same name in the fact table."""
        return self.schema.names[0]

    @property
    def code(self) -> str:
        """The first (and usually only) column of the natural key."""
        return self.natural_key[0]


DATE = Dimension("date", schemas.DIM_DATE, ("date_occ",))
AREA = Dimension("area", schemas.DIM_AREA, ("area", "area_name", "rpt_dist_no"))
CRIME = Dimension("crime", schemas.DIM_CRIME, ("crm_cd",), "crm_cd_desc", UNKNOWN_CODE)
PREMIS = Dimension(
    "premis", schemas.DIM_PREMIS, ("premis_cd",), "premis_desc", UNKNOWN_CODE
)
WEAPON = Dimension(
    "weapon", schemas.DIM_WEAPON, ("weapon_used_cd",), "weapon_desc", UNKNOWN_CODE
)
STATUS = Dimension(
    "status", schemas.DIM_STATUS, ("status",), "status_desc", UNKNOWN_STATUS
)
AGE_GROUP = Dimension(
    "age_group", schemas.DIM_AGE_GROUP, ("age_group_label",), None, UNKNOWN_LABEL
)

CODED_DIMENSIONS = (CRIME, PREMIS, WEAPON)
REPORT_DIMENSIONS = (DATE, AREA, *CODED_DIMENSIONS, STATUS)
DIMENSIONS = (*REPORT_DIMENSIONS, AGE_GROUP)
NATURAL_KEYS = tuple(
    name for dimension in REPORT_DIMENSIONS for name in dimension.natural_key
)


def build_age_dimension(spark: SparkSession) -> DataFrame:
    """Build the static age group dimension."""
    return literal_dataframe(spark, (*AGE_BANDS, UNKNOWN_AGE), AGE_GROUP.schema)


def extract_members(dimension: Dimension, reports: DataFrame) -> DataFrame:
    """Extract members, without surrogate keys, from all reports, including duplicates and revisions.

    Date and area members are the distinct values present. Each code gets its most frequent
    description, and the unknown member is added unless its code already appears in the reports.
    """
    if dimension is DATE:
        raw_dates = select_distinct_members(reports, DATE.natural_key)
        dates = raw_dates.withColumn(
            "date_occ", with_pushdown_barrier(parse_date("date_occ"))
        )
        return select_distinct_members(dates, DATE.natural_key).withColumns(
            date_parts("date_occ")
        )
    if dimension is AREA:
        return select_distinct_members(reports, AREA.natural_key)
    if dimension is STATUS:
        reports = reports.withColumn("status", normalize_code("status"))
    frequencies = with_unknown_member(
        count_value_frequencies(reports, dimension.natural_key, dimension.description),
        {dimension.code: dimension.unknown, dimension.description: UNKNOWN_LABEL},
    )
    top_descriptions = select_top_values(
        frequencies, dimension.natural_key, dimension.description
    )
    return top_descriptions.selectExpr(
        dimension.code, dimension.description, "votes = 0 AS is_added"
    )


def assign_member_keys(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Assign surrogate keys from 1 in natural-key order, with an added unknown member last."""
    order_by = (
        ("is_added", dimension.code) if dimension.description else dimension.natural_key
    )
    return conform_to_schema(
        assign_surrogate_keys(members, order_by, dimension.key), dimension.schema
    )


def build_new_members(
    dimension: Dimension, existing: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the `candidates` missing from `existing`, with surrogate keys above the current maximum."""
    max_key = F.greatest(F.max(dimension.key), F.lit(0))
    (offset,) = coalesce_if_small(existing).agg(max_key).first()
    new_members = assign_member_keys(
        dimension, find_missing_members(existing, candidates, dimension.natural_key)
    )
    return new_members.withColumn(dimension.key, F.col(dimension.key) + offset)


def build_dimension(dimension: Dimension, reports: DataFrame) -> DataFrame:
    """Build a complete dimension table, reading only the one to three report columns it needs."""
    if dimension is AGE_GROUP:
        return build_age_dimension(reports.sparkSession)
    return assign_member_keys(dimension, extract_members(dimension, reports))


def extract_code_descriptions(reports: DataFrame) -> DataFrame:
    """Return (`dimension`, `code`, `description`) for each reported offence, premise and weapon code."""
    return union_all(
        filter_not_null(reports, dimension.code).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.code).alias("code"),
            F.col(dimension.description).alias("description"),
        )
        for dimension in CODED_DIMENSIONS
    )


def union_coded_dimensions(dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Union the three coded dimensions as (`dimension`, `member_key`, `code`, `description`)."""
    return union_all(
        dimensions[dimension]
        .select(F.lit(dimension.name), *dimension.schema.names)
        .toDF("dimension", "member_key", "code", "description")
        for dimension in CODED_DIMENSIONS
    )
