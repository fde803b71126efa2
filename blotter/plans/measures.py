"""Jobs that compute individual dashboard measures over all years in the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from blotter.analytics import baseline, series, staffing, weapons
from blotter.analytics.volatility import rank_divisions, summarize_volatility
from blotter.functions.codes import weapon_flag_by_code
from blotter.operators.members import filter_not_null
from blotter.plans.inputs import read_stored_incidents
from blotter.sources.scratch import checkpoint


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per division and calendar month."""
    return series.monthly_counts(read_stored_incidents(spark, data_dir))


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each division's monthly counts."""
    summary_df = summarize_volatility(monthly_counts(spark, data_dir))
    return summary_df.select("division", "months", "volatility")


def volatility_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each division's volatility relative to its mean monthly count."""
    summary_df = summarize_volatility(monthly_counts(spark, data_dir))
    return summary_df.select(
        "division", "mean_incidents", "volatility", "volatility_index"
    )


def volatility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank divisions by volatility index."""
    return rank_divisions(monthly_counts(spark, data_dir))


def capacity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each monthly count from the division's mean; a positive gap means overstaffed."""
    return staffing.with_capacity_gap(monthly_counts(spark, data_dir))


def citywide_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute citywide monthly totals and index them against their mean."""
    return baseline.citywide_baseline(checkpoint(monthly_counts(spark, data_dir)))


def normalized_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each division's monthly counts by its monthly mean."""
    return baseline.with_normalized_incidents(monthly_counts(spark, data_dir))


def normalized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility and volatility index of each division's normalized monthly counts."""
    summary_df = summarize_volatility(
        normalized_activity(spark, data_dir), of="normalized"
    )
    return summary_df.select("division", "volatility", "volatility_index")


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the citywide index from each division's normalized monthly counts."""
    return baseline.with_baseline_deviation(checkpoint(monthly_counts(spark, data_dir)))


def weapon_flag_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each incident's weapon description identifies a weapon."""
    flagged_df = weapons.with_weapon_flags(read_stored_incidents(spark, data_dir))
    return flagged_df.select("dr_no", "weapon_desc", "flag_by_desc")


def weapon_flag_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether any weapon was recorded for each incident, based on its weapon code."""
    flag = weapon_flag_by_code("weapon_used_cd").alias("flag_by_code")
    return read_stored_incidents(spark, data_dir).rows.select(
        "dr_no", "weapon_used_cd", flag
    )


def premise_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank premise types by incident count."""
    premises_df = weapons.premise_intensity(read_stored_incidents(spark, data_dir))
    return premises_df.select("premise", "incidents", "volume_rank")


def weapon_rate_by_premise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of incidents involving a weapon by premise type."""
    rates_df = weapons.premise_division_rates(read_stored_incidents(spark, data_dir))
    return weapons.aggregate_weapon_rates(
        filter_not_null(rates_df, "premise"), "premise"
    )


def weapon_rate_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of incidents involving a weapon by premise type and division."""
    rates_df = weapons.premise_division_rates(read_stored_incidents(spark, data_dir))
    return filter_not_null(rates_df, "premise", "division")
