"""Forecast next year's monthly demand per division."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.analytics.incidents import Incidents
from blotter.analytics.series import (
    MONTHS,
    fill_empty_months,
    monthly_counts,
    complete_year_range,
)
from blotter.functions.dates import YearRange, period_month, period_year


def forecast_demand(
    incidents: Incidents, history: YearRange | None = None
) -> DataFrame:
    """Return a monthly `forecast` for the year after `history`, with `actual` and `year_before`.

    The forecast is a yearly total times a monthly share. The total extrapolates the division's
    linear trend, and the share blends citywide seasonality with the division's own. The trend and
    the seasonal deviation are both shrunk to account for Poisson noise (James-Stein), so a small
    division falls back to its mean total and citywide seasonality. Incidents after `history`
    affect only `actual`.

    `history` defaults to the `complete_year_range` of the data.
    """
    history = history or complete_year_range(monthly_counts(incidents))
    monthly_df = _with_share_of_year(_pool_monthly_history(incidents, history))
    return monthly_df.select(
        "division",
        (F.col("month") + 100 * (history[1] + 1)).alias("period"),
        "actual",
        "year_before",
        (_forecast_yearly_total(history) * F.col("share")).alias("forecast"),
    )


def _pool_monthly_history(incidents: Incidents, history: YearRange) -> DataFrame:
    """Aggregate to twelve monthly rows for each division with incidents in `history`.

    `own` is the division's historical count for the month and `total` its sum over all months.
    `tilt` is the slope numerator: the sum of counts times their year's offset from the midpoint.
    """
    first_year, last_year = history
    year_range = (first_year, last_year + 1)
    year = period_year("period")
    count = F.col("incidents")
    historical_count = F.when(year <= last_year, count)
    return (
        fill_empty_months(monthly_counts(incidents, year_range), year_range)
        .groupBy("division", period_month("period").alias("month"))
        .agg(
            F.sum(historical_count).alias("own"),
            F.sum(historical_count * (year - (first_year + last_year) / 2)).alias(
                "tilt"
            ),
            F.sum(F.when(year == last_year + 1, count)).alias("actual"),
            F.sum(F.when(year == last_year, count)).alias("year_before"),
        )
        .withColumn("city", F.sum("own").over(Window.partitionBy("month")))
        .withColumns(
            {
                "total": _sum_over_year(F.col("own")),
                "tilt": _sum_over_year(F.col("tilt")),
            }
        )
        .where("total > 0")
    )


def _with_share_of_year(monthly_df: DataFrame) -> DataFrame:
    """Add each month's `share` of the yearly total.

    A division's deviation from citywide seasonality is decomposed into an annual harmonic and a
    residual. The harmonic has only two parameters, so it can be estimated from far fewer incidents.
    """
    baseline = F.col("citylike")
    harmonic = F.col("wave")
    deviation = F.col("own") - baseline
    angle = F.col("month") * (2 * math.pi / len(MONTHS))
    projection = sum(
        _sum_over_year(deviation * basis) * basis
        for basis in (F.sin(angle), F.cos(angle))
    )

    def shrink(component: Column, degrees_of_freedom: int) -> Column:
        chi_square = _sum_over_year(F.try_divide(component**2, baseline))
        return component * _shrinkage_weight(chi_square, degrees_of_freedom)

    expected = (
        baseline + shrink(harmonic, 2) + shrink(deviation - harmonic, len(MONTHS) - 3)
    )
    return (
        monthly_df.withColumn(
            "citylike", F.col("total") * (F.col("city") / _sum_over_year(F.col("city")))
        )
        .withColumn("wave", projection * 2 / len(MONTHS))
        .withColumn("share", F.greatest(expected, F.lit(0.0)) / F.col("total"))
    )


def _forecast_yearly_total(history: YearRange) -> Column:
    """Forecast the total incident count for the year after `history`."""
    first_year, last_year = history
    mid_year = (first_year + last_year) / 2
    year_sum_of_squares = sum(
        (year - mid_year) ** 2 for year in range(first_year, last_year + 1)
    )
    mean = F.col("total") / (last_year - first_year + 1)
    slope = F.zeroifnull(F.try_divide("tilt", F.lit(year_sum_of_squares)))
    shrunk_slope = slope * _shrinkage_weight(slope * F.col("tilt") / mean, 1)
    return F.greatest(mean + shrunk_slope * (last_year + 1 - mid_year), F.lit(0.0))


def _sum_over_year(value: Column) -> Column:
    """Sum `value` over each division's twelve months."""
    return F.sum(value).over(Window.partitionBy("division"))


def _shrinkage_weight(chi_square: Column, degrees_of_freedom: int) -> Column:
    """Return the fraction of an effect, from 0 to 1, that is not attributable to noise."""
    return F.greatest(
        1 - F.try_divide(F.lit(degrees_of_freedom), chi_square), F.lit(0.0)
    )
