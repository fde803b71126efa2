"""Detect emerging hotspots of armed incidents with a multi-resolution space-time scan."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.analytics.incidents import Incidents
from blotter.analytics.zones import filter_armed_geolocated, explode_to_neighbour_cells
from blotter.functions.dates import month_number, to_period, period_of_month_number
from blotter.functions.places import CELL_COLUMNS, grid_cell_columns
from blotter.functions.statistics import poisson_log_tail
from blotter.operators.numbering import assign_surrogate_keys
from blotter.sources.scratch import checkpoint

# Cells per degree: a fine grid for a few streets and a coarse one for whole districts.
GRID_RESOLUTIONS = (128, 32)
RESOLUTION_COLUMN = "cells_per_degree"
GRID_CELL_KEY = (RESOLUTION_COLUMN, *CELL_COLUMNS)


def emerging_zones(
    incidents: Incidents,
    grids: Sequence[int] = GRID_RESOLUTIONS,
    level: float = 0.05,
    watch_level: float | None = None,
) -> DataFrame:
    """Find grid blocks and month intervals with significantly more armed incidents than expected.

    A block is 3x3 cells in one of the `grids`. Its expected count in an interval is its all-time
    count multiplied by the interval's share of citywide armed incidents, which controls for both
    consistently busy locations and citywide seasonality (the space-time permutation model of
    Kulldorff et al., 2005). Intervals of every length are tested.

    A returned zone overlaps no stronger zone on any grid. It is `confirmed` if its Poisson
    `p_value` is at most `level` after Bonferroni correction, with all grids weighted equally.
    Setting `watch_level` also returns unconfirmed signals whose unadjusted `p_value` is at most
    that level. Most of those are false positives.
    """
    if any(max(grids) % resolution for resolution in grids):
        raise ValueError(
            "the cells of every grid must be made of whole cells of the finest"
        )
    monthly = checkpoint(
        _monthly_observed_and_expected(
            checkpoint(_monthly_cell_counts(incidents, grids))
        )
    )
    n_months = F.count_distinct("last_month")
    n_tests = (
        F.count_distinct(*CELL_COLUMNS) * n_months * (n_months + 1) / 2 * len(grids)
    )
    # One row per grid, so small enough to broadcast.
    test_counts = F.broadcast(
        monthly.groupBy(RESOLUTION_COLUMN).agg(n_tests.alias("tests"))
    )

    adjusted_p = F.least(F.exp("log_p") * F.col("tests"), F.lit(1.0))
    is_signal = adjusted_p <= level
    if watch_level is not None:
        is_signal |= F.exp("log_p") <= watch_level
    signals = _select_disjoint_intervals(
        _candidate_intervals(monthly)
        .join(test_counts, RESOLUTION_COLUMN)
        .where(is_signal)
    )
    zones = _drop_overlapping_signals(signals, max(grids))
    return zones.select(
        *GRID_CELL_KEY,
        ((F.col("cell_y") + 0.5) / F.col(RESOLUTION_COLUMN)).alias("lat"),
        ((F.col("cell_x") + 0.5) / F.col(RESOLUTION_COLUMN)).alias("lon"),
        period_of_month_number("first_month").alias("first_period"),
        period_of_month_number("last_month").alias("last_period"),
        F.col("observed").alias("weapon_incidents"),
        "expected",
        F.expr("observed / expected").alias("risk_ratio"),
        F.exp("log_p").alias("p_value"),
        adjusted_p.alias("adjusted_p_value"),
        (adjusted_p <= level).alias("confirmed"),
    )


def _monthly_cell_counts(incidents: Incidents, grids: Sequence[int]) -> DataFrame:
    armed = filter_armed_geolocated(incidents).dated().rows
    month = month_number(to_period("date_occ")).alias("last_month")
    exploded = armed.withColumn(RESOLUTION_COLUMN, F.explode(F.lit(list(grids))))
    grouped = exploded.groupBy(
        RESOLUTION_COLUMN, *grid_cell_columns(F.col(RESOLUTION_COLUMN)), month
    )
    return grouped.agg(F.count("*").alias("incidents"))


def _monthly_observed_and_expected(counts: DataFrame) -> DataFrame:
    """Return monthly and cumulative observed and expected counts per block and non-empty month."""

    def compute_running_totals(
        df: DataFrame, output_col: str, *group_cols: str
    ) -> DataFrame:
        window = Window.partitionBy(*group_cols)
        monthly = df.groupBy(*group_cols, "last_month").agg(
            F.sum("incidents").alias(output_col)
        )
        return monthly.withColumns(
            {
                f"{output_col}_so_far": F.sum(output_col).over(
                    window.orderBy("last_month")
                ),
                f"{output_col}_total": F.sum(output_col).over(window),
            }
        )

    blocks = compute_running_totals(
        explode_to_neighbour_cells(counts), "observed", *GRID_CELL_KEY
    )
    return blocks.join(
        compute_running_totals(counts, "city", RESOLUTION_COLUMN),
        [RESOLUTION_COLUMN, "last_month"],
    ).selectExpr(
        *GRID_CELL_KEY,
        "last_month",
        "observed",
        "observed_so_far",
        "observed_total / city_total * city AS expected",
        "observed_total / city_total * city_so_far AS expected_so_far",
    )


def _candidate_intervals(monthly: DataFrame) -> DataFrame:
    """Return each block's intervals whose first and last months exceed their expected counts.

    Any other interval would be more significant if trimmed. The number of candidates scales with
    the number of months, not with incident volume.
    """
    start = F.struct(
        F.col("last_month").alias("first_month"),
        F.expr("observed_so_far - observed").alias("observed_before"),
        F.expr("expected_so_far - expected").alias("expected_before"),
    )
    starts = F.collect_list(start).over(
        Window.partitionBy(*GRID_CELL_KEY).orderBy("last_month")
    )
    return (
        monthly.where("observed > expected")
        .withColumn("starts", starts)
        .select("*", F.inline("starts"))
        .selectExpr(
            *GRID_CELL_KEY,
            "first_month",
            "last_month",
            "observed_so_far - observed_before AS observed",
            "expected_so_far - expected_before AS expected",
        )
        .withColumn("log_p", poisson_log_tail("observed", "expected"))
    )


def _select_disjoint_intervals(signals: DataFrame) -> DataFrame:
    """Greedily select non-overlapping intervals for each block, most significant first."""

    def append_if_disjoint(acc: Column, interval: Column) -> Column:
        def overlaps(other: Column) -> Column:
            start = F.greatest(other["first_month"], interval["first_month"])
            return start <= F.least(other["last_month"], interval["last_month"])

        return F.when(F.exists(acc, overlaps), acc).otherwise(
            F.array_append(acc, interval)
        )

    interval = F.struct("log_p", *signals.drop("log_p", *GRID_CELL_KEY).columns)
    blocks = signals.groupBy(*GRID_CELL_KEY).agg(
        F.sort_array(F.collect_list(interval)).alias("ranked")
    )
    disjoint_intervals = F.aggregate(
        "ranked", F.slice("ranked", 1, 1), append_if_disjoint
    )
    return blocks.select(*GRID_CELL_KEY, F.inline(disjoint_intervals))


def _drop_overlapping_signals(signals: DataFrame, finest_resolution: int) -> DataFrame:
    """Keep the signals that rank first in every month and finest-grid cell they cover.

    To avoid a pairwise self-join, each signal is exploded into its space-time cells and the best
    rank is taken per cell.
    """
    ranked = assign_surrogate_keys(
        signals, ["log_p", *GRID_CELL_KEY, "last_month"], "rank"
    )
    scale = (finest_resolution / F.col(RESOLUTION_COLUMN)).cast("int")
    spans = {
        "month": F.sequence("first_month", "last_month"),
        "y": F.sequence(
            (F.col("cell_y") - 1) * scale, (F.col("cell_y") + 2) * scale - 1
        ),
        "x": F.sequence(
            (F.col("cell_x") - 1) * scale, (F.col("cell_x") + 2) * scale - 1
        ),
    }
    signal_cells = ranked
    for axis, span in spans.items():
        signal_cells = signal_cells.withColumn(axis, F.explode(span))
    top_rank_counts = (
        signal_cells.groupBy(*spans)
        .agg(F.min("rank").alias("rank"))
        .groupBy("rank")
        .count()
    )
    n_covered_cells = math.prod(map(F.size, spans.values()))
    return ranked.join(top_rank_counts, "rank").where(F.col("count") == n_covered_cells)
