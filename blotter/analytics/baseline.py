"""Compare divisions with a citywide baseline to isolate local variation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.analytics.incidents import Incidents
from blotter.analytics.series import fill_empty_months, monthly_counts, seasonal_counts
from blotter.analytics.staffing import with_capacity_gap
from blotter.analytics.volatility import rank_divisions
from blotter.functions.columns import as_wide_decimal
from blotter.functions.dates import YearRange, month_number
from blotter.functions.statistics import correlation
from blotter.operators.frames import grand_total
from blotter.sources.scratch import checkpoint


def with_normalized_incidents(series: DataFrame) -> DataFrame:
    """Add `normalized`: the monthly incident count divided by the division's monthly mean."""
    mean = F.avg("incidents").over(Window.partitionBy("division"))
    return series.withColumn("normalized", F.col("incidents") / mean)


def citywide_baseline(series: DataFrame, time_col: str = "period") -> DataFrame:
    """Return `city_incidents` per month and `city_index`, its ratio to the monthly mean."""
    city_totals = series.groupBy(time_col).agg(
        F.sum("incidents").alias("city_incidents")
    )
    mean = city_totals.agg(F.avg("city_incidents")).scalar()
    return city_totals.withColumn("city_index", F.col("city_incidents") / mean)


def with_baseline_deviation(series: DataFrame, time_col: str = "period") -> DataFrame:
    """Add the division and citywide indices and their difference, the local `deviation`."""
    joined = with_normalized_incidents(series).join(
        citywide_baseline(series, time_col), time_col
    )
    return joined.selectExpr(
        *series.columns,
        "normalized",
        "city_incidents",
        "city_index",
        "normalized - city_index AS deviation",
    )


def monthly_deviation(
    incidents: Incidents, years: YearRange | None = None
) -> DataFrame:
    """Compare each division's monthly counts with its own mean and the citywide baseline."""
    return with_baseline_deviation(
        checkpoint(with_capacity_gap(monthly_counts(incidents, years)))
    )


def local_vs_citywide(
    incidents: Incidents, years: YearRange | None = None
) -> DataFrame:
    """Compare each division's normalized seasonality with the city's and rank by volatility."""
    seasonal = checkpoint(seasonal_counts(incidents, years))
    ranks = rank_divisions(with_normalized_incidents(seasonal), of="normalized")
    deviations = with_baseline_deviation(seasonal, "month").drop("city_incidents")
    return deviations.join(ranks.drop("incidents", "mean_incidents"), "division")


def deviation_streaks(
    incidents: Incidents, years: YearRange | None = None, min_months: int = 3
) -> DataFrame:
    """Find runs of consecutive months in which a division stays above or below the baseline."""
    monthly = checkpoint(monthly_counts(incidents, years))
    division_window = Window.partitionBy("division")
    n_city_months = monthly.agg(F.count_distinct("period")).scalar()
    # Cross-multiply the two indices so that rounding error can't hide an exact zero deviation.
    local = (
        as_wide_decimal("incidents")
        * F.count("*").over(division_window)
        * grand_total(monthly, "incidents")
    )
    citywide = (
        as_wide_decimal("city_incidents")
        * n_city_months
        * F.sum("incidents").over(division_window)
    )
    direction = F.when(local > citywide, "above").when(local < citywide, "below")
    deviations = with_baseline_deviation(monthly).withColumn("direction", direction)

    direction_window = Window.partitionBy("division", "direction").orderBy("period")
    return (
        deviations.where("direction IS NOT NULL")
        .withColumn(
            "streak", month_number("period") - F.row_number().over(direction_window)
        )
        .groupBy("division", "direction", "streak")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").cast("int").alias("months"),
            F.avg("deviation").alias("mean_deviation"),
        )
        .where(F.col("months") >= min_months)
        .select(
            "division",
            "first_period",
            "last_period",
            "direction",
            "months",
            "mean_deviation",
        )
    )


def citywide_correlation(
    incidents: Incidents, years: YearRange | None = None
) -> DataFrame:
    """Return each division's correlation with the rest of the city and its local variance share."""
    series = fill_empty_months(monthly_counts(incidents, years), years)
    rest_of_city = F.sum("incidents").over(Window.partitionBy("period")) - F.col(
        "incidents"
    )
    # Months outside the covered range are low in every division and would inflate the correlation.
    covered_counts = [
        F.when(~F.col("is_stray"), F.col(name)) for name in ("incidents", "rest")
    ]
    return (
        series.withColumn("rest", rest_of_city)
        .groupBy("division")
        .agg(
            F.sum("incidents").alias("incidents"),
            correlation(*covered_counts).alias("correlation"),
        )
        .withColumn("local_share", F.expr("1 - correlation * correlation"))
    )
