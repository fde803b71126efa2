"""Spatial risk analytics: grid cell weapon rates, contiguous hot zones and hot spot persistence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.analytics.incidents import Incidents
from blotter.functions.codes import weapon_flag_by_code
from blotter.functions.dates import YearRange, year_before
from blotter.functions.places import (
    CELL_COLUMNS,
    CELLS_PER_DEGREE,
    has_valid_coordinates,
    grid_cell_columns,
    explode_neighbour_offsets,
)
from blotter.operators.regions import label_connected_regions
from blotter.sources.scratch import checkpoint


def risk_grid(
    incidents: Incidents, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute incident counts and weapon rates for each non-empty cell and its 3x3 neighbourhood.

    Each cell's counts are exploded to its neighbours and aggregated, which avoids a spatial join.
    """
    geolocated_df = incidents.where(has_valid_coordinates()).rows
    cells_df = geolocated_df.groupBy(*grid_cell_columns(cells_per_degree)).agg(
        F.count("*").alias("total"),
        F.sum(weapon_flag_by_code("weapon_used_cd")).alias("armed"),
    )
    by_cell = explode_to_neighbour_cells(cells_df).groupBy(*CELL_COLUMNS)
    totals_df = by_cell.agg(
        F.expr("sum(IF(is_own, total, 0)) AS incidents"),
        F.expr("sum(IF(is_own, armed, 0)) AS weapon_incidents"),
        F.expr("sum(total) AS nearby_incidents"),
        F.expr("sum(armed) / sum(total) AS nearby_rate"),
    )
    return totals_df.where("incidents > 0").selectExpr(
        *CELL_COLUMNS,
        "incidents",
        "weapon_incidents",
        "weapon_incidents / incidents AS weapon_rate",
        "nearby_incidents",
        "nearby_rate",
    )


def hot_zones(
    incidents: Incidents, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Group adjacent cells with above-average armed incident counts into connected zones."""
    counts_df = filter_armed_geolocated(incidents).count_by(
        *grid_cell_columns(cells_per_degree)
    )
    cells_df = checkpoint(counts_df.withColumnRenamed("incidents", "weapon_incidents"))
    mean_count = cells_df.agg(F.avg("weapon_incidents")).first()[0]
    regions_df = label_connected_regions(
        cells_df.where(F.col("weapon_incidents") > F.lit(mean_count))
    )
    zone_cells_df = regions_df.withColumnsRenamed(
        {"region_y": "zone_y", "region_x": "zone_x"}
    )
    zone_totals_df = zone_cells_df.groupBy("zone_y", "zone_x").agg(
        F.count("*").alias("zone_cells"),
        F.sum("weapon_incidents").alias("zone_incidents"),
    )
    joined_df = zone_cells_df.join(zone_totals_df, ["zone_y", "zone_x"])
    return joined_df.select(*zone_cells_df.columns, "zone_cells", "zone_incidents")


def hot_spot_persistence(
    incidents: Incidents,
    years: YearRange | None = None,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Measure how well the previous year's hot cells predict each year's armed incidents.

    A cell is hot if its armed incident count exceeds that year's mean over cells with at least one.
    `hot_cells` counts the previous year's hot cells, `still_hot` counts those that remain hot, and
    `hit_rate` is the share of this year's armed incidents in the previous year's hot cells.
    A year is included only if the previous year had armed incidents.
    """
    armed_incidents = filter_armed_geolocated(incidents).dated(years)
    counts_df = checkpoint(
        armed_incidents.count_by(*grid_cell_columns(cells_per_degree), "year")
    )
    # Small enough to broadcast: one row per year.
    yearly_means_df = F.broadcast(
        counts_df.groupBy("year").agg(F.avg("incidents").alias("mean"))
    )
    cells_df = counts_df.join(yearly_means_df, "year").withColumn(
        "is_hot", F.col("incidents") > F.col("mean")
    )
    summary_df = (
        cells_df.withColumn("was_hot", year_before("is_hot", *CELL_COLUMNS))
        .groupBy("year")
        .agg(
            F.count("*").alias("cells"),
            F.sum("incidents").alias("weapon_incidents"),
            F.count_if("is_hot").alias("hot_cells"),
            F.expr("count_if(was_hot AND is_hot)").alias("still_hot"),
            F.expr("sum(IF(was_hot, incidents, 0)) / sum(incidents)").alias("hit_rate"),
        )
    )
    return summary_df.withColumn("hot_cells", year_before("hot_cells")).where(
        "hot_cells IS NOT NULL"
    )


def place_concentration(incidents: Incidents) -> DataFrame:
    """Measure how concentrated each division's geolocated incidents are across addresses.

    `addresses_for_half` is the minimum number of addresses that account for half of the incidents.
    `gini` ranges from 0 (uniform) towards 1. Addresses are bucketed by incident count to avoid
    sorting them individually.
    """
    address_counts_df = (
        incidents.in_divisions()
        .where(has_valid_coordinates())
        .count_by("division", "lat", "lon")
    )
    buckets_df = address_counts_df.groupBy(
        "division", F.col("incidents").alias("each")
    ).agg(F.count("*").alias("addresses"), F.sum("incidents").alias("incidents"))
    division_window = Window.partitionBy("division")
    running_total = F.sum("incidents").over(division_window.orderBy(F.desc("each")))
    cumulative_df = buckets_df.withColumns(
        {
            "busier": running_total - F.col("incidents"),
            "total": F.sum("incidents").over(division_window),
        }
    )
    addresses_needed = F.ceil((F.col("total") / 2 - F.col("busier")) / F.col("each"))
    addresses_for_half = F.least(
        F.col("addresses"), F.greatest(addresses_needed, F.lit(0))
    )
    # Area under the Lorenz curve by the trapezoidal rule, with one trapezoid per bucket.
    lorenz_area = F.expr(
        "sum(addresses * ((busier + incidents / 2) / total)) / sum(addresses)"
    )
    return cumulative_df.groupBy("division").agg(
        F.sum("incidents").alias("incidents"),
        F.sum("addresses").alias("addresses"),
        F.sum(addresses_for_half).alias("addresses_for_half"),
        (2 * lorenz_area - 1).alias("gini"),
    )


def repeat_risk(incidents: Incidents, days: int = 28) -> DataFrame:
    """Compute how often each offence recurs at the same geolocated address within `days` days.

    A high `repeat_rate` identifies offences where a follow-up visit could prevent a recurrence.
    Pre-aggregating by day limits each window partition to one row per date, even at busy addresses.
    """
    partition_cols = ("crm_cd", "lat", "lon")
    daily_counts_df = (
        incidents.where(has_valid_coordinates())
        .dated()
        .count_by(*partition_cols, "date_occ")
    )
    previous_date = F.lag("date_occ").over(
        Window.partitionBy(*partition_cols).orderBy("date_occ")
    )
    # A day's first incident is a repeat only if the previous date is within `days` days.
    # Further incidents on the same day are always repeats.
    non_repeat_count = F.when(
        F.date_diff("date_occ", previous_date) <= days, 0
    ).otherwise(1)
    return (
        daily_counts_df.withColumn("repeats", F.col("incidents") - non_repeat_count)
        .groupBy("crm_cd")
        .agg(F.sum("incidents").alias("incidents"), F.sum("repeats").alias("repeats"))
        .withColumn("repeat_rate", F.col("repeats") / F.col("incidents"))
    )


def filter_armed_geolocated(incidents: Incidents) -> Incidents:
    """Keep incidents with valid coordinates and any recorded weapon."""
    return incidents.where(
        has_valid_coordinates() & (weapon_flag_by_code("weapon_used_cd") == 1)
    )


def explode_to_neighbour_cells(cells_df: DataFrame) -> DataFrame:
    """Explode each row into nine: one for its own cell (flagged `is_own`) and one per neighbour."""
    neighbour_cols = {
        "cell_y": F.expr("cell_y + dy"),
        "cell_x": F.expr("cell_x + dx"),
        "is_own": F.expr("dy = 0 AND dx = 0"),
    }
    return (
        cells_df.select("*", explode_neighbour_offsets())
        .withColumns(neighbour_cols)
        .drop("dy", "dx")
    )
