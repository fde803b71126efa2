"""Common input for all analyses: one row per incident, from raw reports or a stored star schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions.ages import age_band_key
from blotter.functions.columns import ColumnLike
from blotter.functions.dates import YearRange, date_parts
from blotter.functions.places import division
from blotter.operators.joins import coalesce_if_small, is_broadcastable
from blotter.warehouse.dimensions import (
    CODED_DIMENSIONS,
    REPORT_DIMENSIONS,
    Dimension,
    extract_members,
)
from blotter.warehouse.fact import select_first_versions, with_natural_keys
from blotter.warehouse.star import Star

INCIDENT_COLUMNS = (
    "dr_no",
    "date_occ",
    "year",
    "month",
    "day_of_week",
    "area",
    "division",
    "rpt_dist_no",
    "crm_cd",
    "premis_cd",
    "weapon_used_cd",
    "status",
    *(dimension.key for dimension in CODED_DIMENSIONS),
    "age_group_key",
    *schemas.CARRIED_COLUMNS,
)


@dataclass(frozen=True)
class Incidents:
    """Incident `rows` with the `INCIDENT_COLUMNS`, plus a description lookup per coded dimension.

    Columns that an analysis doesn't use are pruned. Descriptions can be long, so they are kept
    separate and joined after aggregation.
    """

    rows: DataFrame
    descriptions: Callable[[Dimension], DataFrame]

    @classmethod
    def from_reports(cls, reports: DataFrame) -> "Incidents":
        """Build the incidents that a warehouse load of `reports` would produce, in one shuffle.

        Each code maps to a single dimension member here, so the code is used as its key.
        """

        def get_descriptions(dimension: Dimension) -> DataFrame:
            key = F.col(dimension.code).alias(dimension.key)
            return extract_members(dimension, reports).select(
                key, dimension.description
            )

        first_versions = select_first_versions(
            with_natural_keys(reports).withColumn("division", division())
        )
        derived_cols = date_parts("date_occ") | {
            "age_group_key": age_band_key("vict_age")
        }
        derived_cols |= {
            dimension.key: F.col(dimension.code) for dimension in CODED_DIMENSIONS
        }
        return cls(
            first_versions.withColumns(derived_cols).selectExpr(*INCIDENT_COLUMNS),
            get_descriptions,
        )

    @classmethod
    def from_star(cls, star: Star) -> "Incidents":
        """Build incidents from a star schema, using its dimension members exactly as stored.

        The fact rows need no shuffle. A key with no matching dimension member yields nulls.
        """
        dim_tables = {
            dim: coalesce_if_small(star.dimensions[dim]) for dim in REPORT_DIMENSIONS
        }

        def get_descriptions(dimension: Dimension) -> DataFrame:
            return dim_tables[dimension].select(dimension.key, dimension.description)

        # Spark eliminates the join to an unused dimension only if it can prove the key is unique.
        # Large dimensions are not deduplicated, so that skew join optimization still applies.
        join_tables = {
            dim: df.dropDuplicates([dim.key]) if is_broadcastable(df) else df
            for dim, df in dim_tables.items()
        }
        joined = (
            Star(star.fact, join_tables)
            .view(*join_tables)
            .withColumnRenamed("area_name", "division")
        )
        return cls(joined.selectExpr(*INCIDENT_COLUMNS), get_descriptions)

    def where(self, condition: ColumnLike) -> "Incidents":
        """Filter to incidents that match `condition`."""
        return Incidents(self.rows.where(condition), self.descriptions)

    def in_divisions(self) -> "Incidents":
        """Filter to incidents with a non-null division."""
        return self.where("division IS NOT NULL")

    def dated(self, years: YearRange | None = None) -> "Incidents":
        """Filter to incidents with a non-null date, optionally within `years` (inclusive)."""
        return self.where(
            F.year("date_occ").between(*years) if years else "date_occ IS NOT NULL"
        )

    def count_by(self, *columns: ColumnLike) -> DataFrame:
        """Count `incidents` grouped by `columns`, including null groups."""
        return self.rows.groupBy(*columns).agg(F.count("*").alias("incidents"))

    def describe(self, summary: DataFrame, dimension: Dimension) -> DataFrame:
        """Left join a dimension's description onto `summary` using the dimension key."""
        return summary.join(self.descriptions(dimension), dimension.key, "left")
