"""Staffing demand and allocation by division and time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.analytics.incidents import Incidents
from blotter.analytics.series import seasonal_counts
from blotter.functions.columns import as_wide_decimal
from blotter.functions.dates import YearRange, hour_of_day, to_period
from blotter.operators.apportioning import (
    allocate_largest_remainder,
    compute_rebalancing_transfers,
)
from blotter.operators.dedupe import first_per_key
from blotter.operators.frames import with_share
from blotter.sources.scratch import checkpoint

STAFF_POOL_SIZE = 1_000


def with_capacity_gap(series: DataFrame) -> DataFrame:
    """Add `capacity_gap`, assuming staffing for the division's mean; positive means overstaffed."""
    mean = F.avg("incidents").over(Window.partitionBy("division"))
    return series.withColumn("capacity_gap", mean - F.col("incidents"))


def seasonal_allocation(
    incidents: Incidents, pool: int = STAFF_POOL_SIZE, years: YearRange | None = None
) -> DataFrame:
    """Allocate `pool` whole units across divisions in each month, in proportion to demand."""
    seasonal = seasonal_counts(incidents, years)
    return allocate_largest_remainder(
        seasonal, "division", "incidents", pool, within=["month"]
    )


def staff_transfers(
    incidents: Incidents, pool: int = STAFF_POOL_SIZE, years: YearRange | None = None
) -> DataFrame:
    """Compute unit transfers between divisions for each month that has incidents.

    A division's base allocation is its share of the pool by full-year demand. Each month's
    transfers rebalance the base allocation to match that month's `seasonal_allocation`.
    """
    target_allocation = checkpoint(seasonal_allocation(incidents, pool, years))
    yearly_demand = target_allocation.groupBy("division").agg(
        F.sum("incidents").alias("incidents")
    )
    base_allocation = allocate_largest_remainder(
        yearly_demand, "division", "incidents", pool
    )
    # The collected set has at most twelve months.
    months = target_allocation.agg(F.collect_set("month")).scalar()
    monthly_base = base_allocation.withColumn("months", months).withColumn(
        "month", F.explode("months")
    )
    balances = (
        monthly_base.select("division", "month", "units")
        .unionByName(
            target_allocation.selectExpr("division", "month", "-units AS units")
        )
        .groupBy("division", "month")
        .agg(F.sum("units").alias("surplus"))
    )
    transfers = compute_rebalancing_transfers(
        balances, "division", "surplus", within="month"
    )
    return transfers.withColumnsRenamed(
        {"giver": "from_division", "taker": "to_division"}
    )


def roster_gaps(incidents: Incidents, roster: DataFrame) -> DataFrame:
    """Compare rostered `units` with the units needed to meet demand, per area and month.

    `needed_units` distributes a month's units across the rostered areas in proportion to their
    incidents, so `staffing_gap` sums to 0 per month; positive means overstaffed. Both are null in
    a month without incidents. The roster is deduplicated to the latest valid entry per area and
    month, and areas with no valid entry are omitted.
    """
    key_cols = ["area", "period"]
    valid_entries = roster.where(
        "area IS NOT NULL AND period % 100 BETWEEN 1 AND 12 AND units >= 0"
    )
    latest_entries = first_per_key(valid_entries, key_cols, [F.desc("entry_id")])
    demand = incidents.dated().count_by("area", to_period("date_occ").alias("period"))
    month_window = Window.partitionBy("period")
    units_per_incident = F.try_divide(
        F.sum("units").over(month_window), F.sum("incidents").over(month_window)
    )
    return (
        latest_entries.join(demand, key_cols, "left")
        .select(*key_cols, "units", F.zeroifnull("incidents").alias("incidents"))
        .withColumn("needed_units", F.col("incidents") * units_per_incident)
        .withColumn("staffing_gap", F.col("units") - F.col("needed_units"))
    )


def hour_weekday_profile(incidents: Incidents) -> DataFrame:
    """Count each division's incidents by weekday and hour; an invalid time yields a null hour."""
    hour = hour_of_day("time_occ").alias("hour")
    counts = incidents.in_divisions().dated().count_by("division", "day_of_week", hour)
    return with_share(counts, "incidents", within=["division"])


def daily_spikes(
    incidents: Incidents, days: int = 28, deviations: int = 3, min_incidents: int = 3
) -> DataFrame:
    """Find days when a division's z-score against the preceding `days` days exceeds `deviations`.

    Days without incidents count as zero. They add nothing to the sum or sum of squares used for
    the mean and variance, so no zero-filling is needed. The comparison uses exact integer
    arithmetic.
    """
    daily = incidents.in_divisions().dated().count_by("division", "date_occ")
    window = Window.partitionBy("division").orderBy(F.unix_date("date_occ"))

    def trailing_sum(value: Column) -> Column:
        """Subtract two cumulative sums, as Spark would recompute a sliding frame for every row."""
        end_sum, start_sum = (
            F.zeroifnull(
                F.sum(value).over(
                    window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (1, days + 1)
        )
        return end_sum - start_sum

    count = as_wide_decimal("incidents")
    sums = daily.withColumns(
        {"total": trailing_sum(count), "squares": trailing_sum(count * count)}
    )
    total = F.col("total")
    excess = count * days - total
    scaled_variance = F.col("squares") * days - total * total
    is_spike = (excess > 0) & (
        excess * excess * (days - 1) > scaled_variance * (days * deviations**2)
    )
    mean = total.cast("double") / days
    stddev = F.sqrt(scaled_variance.cast("double") / (days * (days - 1)))
    return sums.where((count >= min_incidents) & is_spike).select(
        *daily.columns,
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        F.try_divide(F.col("incidents") - mean, stddev).alias("z_score"),
    )
