"""Demand time series jobs on the raw table: volatility, seasonality, baselines and staffing."""

from pyspark.sql import DataFrame, SparkSession

from blotter.analytics import baseline, series, staffing, volatility
from blotter.models import clusters, expected_counts, forecast
from blotter.plans.inputs import STUDY_YEARS, raw_incidents
from blotter.sources.inputs import read_roster
from blotter.sources.namespace import Namespace


def division_volatility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank divisions by monthly volatility in 2020-2025 to show which need flexible staffing."""
    return volatility.division_ranking(raw_incidents(spark, data_dir), STUDY_YEARS)


def yearly_volatility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank divisions by volatility for each year of 2020-2025 to show whether it persists."""
    return volatility.yearly_ranking(raw_incidents(spark, data_dir), STUDY_YEARS)


def district_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reporting districts within each division by volatility in 2020-2025."""
    return volatility.district_ranking(raw_incidents(spark, data_dir), STUDY_YEARS)


def volatility_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each division's volatility into trend, seasonality, noise and excess variation."""
    return volatility.volatility_sources(raw_incidents(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the strongest level shift in each division's demand."""
    return volatility.level_shifts(raw_incidents(spark, data_dir))


def seasonal_volatility_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the 2020-2025 seasonal dashboard: volatility, capacity gaps and citywide demand."""
    report_df = volatility.seasonal_report(raw_incidents(spark, data_dir), STUDY_YEARS)
    return Namespace.at(spark, target).write("seasonal_volatility", report_df)


def local_vs_citywide_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the dashboard comparing division and citywide seasonality in 2020-2025."""
    report_df = baseline.local_vs_citywide(raw_incidents(spark, data_dir), STUDY_YEARS)
    return Namespace.at(spark, target).write("local_vs_citywide", report_df)


def monthly_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each division's 2020-2025 monthly counts with its mean and the citywide baseline."""
    return baseline.monthly_deviation(raw_incidents(spark, data_dir), STUDY_YEARS)


def baseline_deviation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a division stays above or below the baseline for three months in 2020-2025."""
    return baseline.deviation_streaks(raw_incidents(spark, data_dir), STUDY_YEARS)


def citywide_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each division's demand with the rest of the city's in 2020-2025."""
    return baseline.citywide_correlation(raw_incidents(spark, data_dir), STUDY_YEARS)


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot incident counts by division and year into one column per month."""
    return series.monthly_pivot(raw_incidents(spark, data_dir))


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a division's demand spikes above its trailing four-week baseline."""
    return staffing.daily_spikes(raw_incidents(spark, data_dir))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each division's incidents by weekday and hour for shift planning."""
    return staffing.hour_weekday_profile(raw_incidents(spark, data_dir))


def seasonal_staffing_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 1,000 staff units across divisions each month, based on 2020-2025 demand."""
    return staffing.seasonal_allocation(
        raw_incidents(spark, data_dir), years=STUDY_YEARS
    )


def staff_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan monthly staff transfers from overstaffed to understaffed divisions."""
    return staffing.staff_transfers(raw_incidents(spark, data_dir))


def roster_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's actual monthly staffing with its share of demand."""
    return staffing.roster_gaps(
        raw_incidents(spark, data_dir), read_roster(spark, data_dir)
    )


def monthly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each division's monthly demand for 2025 from 2020-2024, alongside actuals."""
    return forecast.forecast_demand(
        raw_incidents(spark, data_dir), history=(2020, 2024)
    )


def seasonal_premise_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit expected 2020-2025 counts by area, month and premise to identify local excesses."""
    return expected_counts.seasonal_premise_baseline(
        raw_incidents(spark, data_dir), STUDY_YEARS
    )


def district_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts by 2020-2025 seasonality so those with opposite peaks can share staff."""
    return clusters.district_season_clusters(
        raw_incidents(spark, data_dir), years=STUDY_YEARS
    )
