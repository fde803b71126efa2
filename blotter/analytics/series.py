"""Monthly incident counts, the input to the time series analyses.

Only the initial aggregation reads incident-level rows. A series has one row per group and month,
so downstream data size is bounded by the number of months and the dimension cardinality. Wherever
an analysis takes `years`, the default is all years.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.analytics.incidents import Incidents
from blotter.functions.dates import (
    YearRange,
    month_number,
    to_period,
    period_of_month_number,
)
from blotter.sources.scratch import checkpoint

MONTHS = range(1, 13)
DIVISION_KEY = ("division",)
# Minimum count for the first and last months of a series, as a fraction of a typical month's.
COVERAGE_SHARE = 0.1


def monthly_counts(
    incidents: Incidents,
    years: YearRange | None = None,
    group_cols: Sequence[str] = DIVISION_KEY,
) -> DataFrame:
    """Count incidents per group (division by default) and YYYYMM `period`, omitting empty months."""
    period = to_period("date_occ").alias("period")
    return incidents.in_divisions().dated(years).count_by(*group_cols, period)


def seasonal_counts(incidents: Incidents, years: YearRange | None = None) -> DataFrame:
    """Count incidents per division and `month` of the year, pooled across years."""
    return incidents.in_divisions().dated(years).count_by("division", "month")


def covered_month_range(monthly: DataFrame) -> range:
    """Return the `month_number` range covered by reporting, excluding outlier dates at either end.

    The typical monthly count is an incident-weighted mean, so nearly empty months have little
    effect on it.
    """
    city_counts = dict(
        monthly.groupBy(month_number("period")).sum("incidents").collect()
    )
    weighted_mean = sum(count**2 for count in city_counts.values()) / max(
        1, sum(city_counts.values())
    )
    covered = [
        month
        for month, count in city_counts.items()
        if count >= COVERAGE_SHARE * weighted_mean
    ]
    return range(min(covered), max(covered) + 1) if covered else range(0)


def complete_year_range(monthly: DataFrame) -> YearRange:
    """Return the years spanned by `covered_month_range`, excluding partial years at either end.

    The first year is dropped if it has no January data, and the last if it has no December data.
    Falls back to the first year if none remain.
    """
    monthly = checkpoint(monthly)
    covered = covered_month_range(monthly)
    periods = {period for (period,) in monthly.select("period").distinct().collect()}
    first_year = covered.start // len(MONTHS)
    last_year = (covered.stop - 1) // len(MONTHS)
    start = first_year if 100 * first_year + MONTHS[0] in periods else first_year + 1
    end = last_year if 100 * last_year + MONTHS[-1] in periods else last_year - 1
    return (start, end) if start <= end else (first_year, first_year)


def fill_empty_months(
    monthly: DataFrame,
    years: YearRange | None = None,
    group_cols: Sequence[str] = DIVISION_KEY,
) -> DataFrame:
    """Zero-fill missing months so that every group has a row for each month of `years`.

    If `years` is omitted, fills the `covered_month_range`. Rows outside the range are kept and
    flagged with `is_stray`.
    """
    if years:
        months = range(len(MONTHS) * years[0], len(MONTHS) * (years[1] + 1))
    else:
        monthly = checkpoint(monthly)
        months = covered_month_range(monthly)
    # Each group's map is bounded at one entry per month.
    entries = F.collect_list(F.struct(month_number("period"), "incidents"))
    count_maps = monthly.groupBy(*group_cols).agg(
        F.map_from_entries(entries).alias("calendar")
    )
    first = F.lit(months.start)
    last = F.lit(months.stop - 1)
    month = F.col("number")
    all_months = F.explode(
        F.array_union(F.sequence(first, last), F.map_keys("calendar"))
    )
    return count_maps.withColumn("number", all_months).select(
        *group_cols,
        period_of_month_number(month).alias("period"),
        F.zeroifnull(F.col("calendar")[month]).alias("incidents"),
        (~month.between(first, last)).alias("is_stray"),
    )


def monthly_pivot(incidents: Incidents) -> DataFrame:
    """Pivot counts per division and year into `m01` to `m12` (null if empty), plus a `total`."""
    counts = incidents.in_divisions().dated().count_by("division", "year", "month")
    month_cols = [
        F.expr(f"sum(IF(month = {m}, incidents, NULL)) AS m{m:02}") for m in MONTHS
    ]
    return counts.groupBy("division", "year").agg(
        *month_cols, F.sum("incidents").alias("total")
    )
