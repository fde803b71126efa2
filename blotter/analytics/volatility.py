"""Demand volatility, measured as the dispersion of monthly counts relative to their mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.analytics.incidents import Incidents
from blotter.analytics.limits import LARGE_DIVISION_THRESHOLD
from blotter.analytics.series import (
    DIVISION_KEY,
    MONTHS,
    fill_empty_months,
    monthly_counts,
    seasonal_counts,
)
from blotter.analytics.staffing import with_capacity_gap
from blotter.functions.dates import YearRange, period_month, period_year, year_before
from blotter.functions.statistics import coefficient_of_variation
from blotter.operators.dedupe import first_per_key
from blotter.sources.scratch import checkpoint

RANK_DECIMALS = 6


def summarize_volatility(
    series: DataFrame, group_cols: Sequence[str] = DIVISION_KEY, of: str = "incidents"
) -> DataFrame:
    """Aggregate a monthly series into volatility statistics per group.

    `volatility` is the sample standard deviation of the column `of`, null for a single month, and
    `volatility_index` divides it by that column's mean, which makes groups of any size comparable.
    """
    return series.groupBy(*group_cols).agg(
        F.count("*").cast("int").alias("months"),
        F.expr("int(count_if(incidents = 0)) AS empty_months"),
        F.sum("incidents").alias("incidents"),
        F.avg("incidents").alias("mean_incidents"),
        F.stddev_samp(of).alias("volatility"),
        coefficient_of_variation(of).alias("volatility_index"),
    )


def volatility_rank(*partition_cols: str) -> Column:
    """Rank groups by descending `volatility_index`, with nulls last.

    Indices are rounded to six decimals so that floating-point noise doesn't break ties.
    """
    index = F.round("volatility_index", RANK_DECIMALS)
    return F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(index.desc_nulls_last())
    )


def rank_divisions(series: DataFrame, of: str = "incidents") -> DataFrame:
    """Return one row per division in `series`, with its volatility and `volatility_rank`."""
    summary = summarize_volatility(series, of=of).drop("months", "empty_months")
    return summary.withColumn("volatility_rank", volatility_rank())


def division_ranking(
    incidents: Incidents,
    years: YearRange | None = None,
    large: int = LARGE_DIVISION_THRESHOLD,
) -> DataFrame:
    """Rank divisions by monthly volatility, overall and among those with over `large` incidents."""
    ranked = rank_divisions(monthly_counts(incidents, years))
    flagged = ranked.withColumn("large", F.col("incidents") > large)
    return flagged.withColumn(
        "large_rank", F.when(F.col("large"), volatility_rank("large"))
    )


def yearly_ranking(incidents: Incidents, years: YearRange | None = None) -> DataFrame:
    """Rank divisions by volatility within each year, with positions gained year over year."""
    monthly = monthly_counts(incidents, years).withColumn("year", period_year("period"))
    ranked = (
        summarize_volatility(monthly, ["division", "year"])
        .where("months >= 2")
        .select("division", "year", "months", "volatility_index")
        .withColumn("volatility_rank", volatility_rank("year"))
    )
    prior_year_rank = year_before("volatility_rank", "division")
    return ranked.withColumn("rank_change", prior_year_rank - F.col("volatility_rank"))


def district_ranking(incidents: Incidents, years: YearRange | None = None) -> DataFrame:
    """Rank reporting districts by volatility within their division, zero-filling empty months."""
    district_key = ["division", "rpt_dist_no"]
    series = fill_empty_months(
        monthly_counts(incidents, years, district_key), years, district_key
    )
    return (
        summarize_volatility(series, district_key)
        .select(
            *district_key, "incidents", "empty_months", "volatility", "volatility_index"
        )
        .withColumn("rank_in_division", volatility_rank("division"))
    )


def seasonal_report(incidents: Incidents, years: YearRange | None = None) -> DataFrame:
    """Return seasonal volatility, capacity gap and city demand per division and month of year."""
    seasonal = checkpoint(seasonal_counts(incidents, years))
    ranks = rank_divisions(seasonal).drop("incidents")
    report = with_capacity_gap(seasonal.join(ranks, "division"))
    return report.withColumn(
        "city_incidents", F.sum("incidents").over(Window.partitionBy("month"))
    )


def volatility_sources(
    incidents: Incidents, years: YearRange | None = None
) -> DataFrame:
    """Decompose the variance of each division's zero-filled monthly counts into four shares.

    Variation between years (`trend_share`) and between months of the year (`season_share`) is
    predictable. Of the residual, `chance_share` is the expected Poisson noise, which makes small
    divisions look volatile. Only `unexplained_share` reflects real instability. The shares sum to
    1, and are null if all months are equal. `stray_incidents` counts incidents dated outside the
    range covered by reporting, which are excluded because their months are not comparable.
    """
    series = fill_empty_months(monthly_counts(incidents, years), years)
    year = period_year("period")
    month = period_month("period")

    def demean(column: str, *group_cols: Column) -> Column:
        return F.col(column) - F.avg(column).over(
            Window.partitionBy("division", *group_cols)
        )

    def null_if_out_of_range(value: Column) -> Column:
        return F.when(~F.col("is_stray"), value)

    # Demeaning by year and then by month gives an exact decomposition, even with a partial year.
    deviations = (
        series.withColumn("count", null_if_out_of_range(F.col("incidents")))
        .withColumns({"overall": demean("count"), "in_year": demean("count", year)})
        .withColumn("residue", demean("in_year", month))
    )
    n_years, n_months = (
        F.size(F.collect_set(null_if_out_of_range(part))) for part in (year, month)
    )
    sums_of_squares = deviations.groupBy("division").agg(
        F.sum("incidents").alias("incidents"),
        F.expr("sum(IF(is_stray, incidents, 0))").alias("stray_incidents"),
        F.avg("count").alias("mean"),
        (F.count("count") - n_years - n_months + 1).alias("degrees_of_freedom"),
        F.expr("sum(pow(overall, 2))").alias("total"),
        F.expr("sum(pow(overall - in_year, 2))").alias("trend"),
        F.expr("sum(pow(in_year - residue, 2))").alias("season"),
        F.expr("sum(pow(residue, 2))").alias("rest"),
    )
    # The variance of a Poisson count is its mean.
    poisson_noise = F.expr("least(rest, mean * greatest(degrees_of_freedom, 0))")
    return sums_of_squares.select(
        "division",
        "incidents",
        "stray_incidents",
        F.try_divide("trend", "total").alias("trend_share"),
        F.try_divide("season", "total").alias("season_share"),
        F.try_divide(poisson_noise, "total").alias("chance_share"),
        F.try_divide(F.col("rest") - poisson_noise, "total").alias("unexplained_share"),
    )


def level_shifts(incidents: Incidents, years: YearRange | None = None) -> DataFrame:
    """Find each division's strongest level shift, a lasting change that transfers can't absorb.

    Each month is tested as a change point (`first_period`) by comparing the twelve months starting
    there with the previous twelve, which cancels out seasonality. `z_score` is the difference
    divided by its Poisson standard deviation. As the most extreme of many comparisons, it is weak
    evidence below a magnitude of about 3.5. If `years` is omitted, the start and end of reporting
    are not mistaken for shifts.
    """
    series = fill_empty_months(monthly_counts(incidents, years), years).where(
        "NOT is_stray"
    )
    window = Window.partitionBy("division").orderBy("period")
    span = len(MONTHS)
    rolling_totals = series.select(
        "division",
        F.col("period").alias("first_period"),
        F.sum("incidents").over(window.rowsBetween(-span, -1)).alias("year_before"),
        F.sum("incidents").over(window.rowsBetween(0, span - 1)).alias("year_after"),
        F.count("*").over(window.rowsBetween(-span, span - 1)).alias("months"),
    )
    shift = F.expr("year_after - year_before")
    two_year_total = F.expr("year_after + year_before")
    candidates = (
        rolling_totals.where(F.col("months") == 2 * span)
        .withColumn(
            "z_score", F.zeroifnull(F.try_divide(shift, F.sqrt(two_year_total)))
        )
        .drop("months")
    )
    abs_z_score = F.round(F.abs("z_score"), RANK_DECIMALS)
    return first_per_key(candidates, ["division"], [abs_z_score.desc(), "first_period"])
