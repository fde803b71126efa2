"""Weapon risk analytics: weapon involvement rates by premise type and division."""

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.analytics.incidents import Incidents
from blotter.analytics.limits import (
    DASHBOARD_PREMISE_THRESHOLD,
    LARGE_DIVISION_THRESHOLD,
    RELIABLE_PREMISE_THRESHOLD,
    VOLUME_THRESHOLDS,
)
from blotter.functions.codes import weapon_flag_by_code, weapon_flag_by_description
from blotter.functions.dates import YearRange
from blotter.functions.statistics import wilson_interval
from blotter.operators.frames import with_share
from blotter.operators.joins import broadcast_if_small
from blotter.operators.members import filter_not_null
from blotter.operators.thresholds import (
    Threshold,
    filter_rows_by_group_size,
    filter_cells_by_group_size,
)
from blotter.sources.scratch import materialize
from blotter.warehouse.dimensions import PREMIS, WEAPON, Dimension


class ArmedDefinition(Enum):
    """Rule for classifying an incident as armed. The rules differ on unknown weapon types."""

    BY_DESCRIPTION = "description"
    BY_CODE = "code"


def with_weapon_flags(incidents: Incidents) -> DataFrame:
    """Return each incident with its canonical weapon description and both weapon flags."""
    return _incidents_with_descriptions(incidents, WEAPON).select(
        "dr_no",
        "weapon_used_cd",
        "weapon_desc",
        weapon_flag_by_description("weapon_desc").alias("flag_by_desc"),
        weapon_flag_by_code("weapon_used_cd").alias("flag_by_code"),
    )


def filter_high_volume_incidents(
    incidents: Incidents, limits: Mapping[str, Threshold] = VOLUME_THRESHOLDS
) -> DataFrame:
    """Keep incidents whose premise and division both exceed their thresholds; add both totals."""
    enriched_df = _incidents_with_descriptions(incidents, PREMIS)
    incidents_df = enriched_df.selectExpr("dr_no", "premis_desc AS premise", "division")
    filtered_df = filter_rows_by_group_size(
        materialize(incidents_df), limits, "incidents"
    )
    return filtered_df.select(
        *incidents_df.columns, *(f"{name}_incidents" for name in limits)
    )


def count_armed_incidents(
    incidents: Incidents, definition: ArmedDefinition, *group_cols: str
) -> DataFrame:
    """Count total and armed incidents per group and weapon code, for `aggregate_weapon_rates`."""
    if definition is ArmedDefinition.BY_CODE:
        counts_df = incidents.count_by(*group_cols, "weapon_used_cd")
        weapon_flag = weapon_flag_by_code("weapon_used_cd")
    else:
        counts_df = incidents.describe(
            incidents.count_by(*group_cols, "weapon_used_cd", WEAPON.key), WEAPON
        )
        weapon_flag = weapon_flag_by_description("weapon_desc")
    return counts_df.withColumn("weapon_incidents", F.col("incidents") * weapon_flag)


def aggregate_weapon_rates(
    counts_df: DataFrame, *group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate counts into `incidents`, `weapon_incidents`, `weapon_rate` and any `extra_aggs`."""
    return counts_df.groupBy(*group_cols).agg(
        F.sum("incidents").alias("incidents"),
        F.sum("weapon_incidents").alias("weapon_incidents"),
        F.expr("sum(weapon_incidents) / sum(incidents) AS weapon_rate"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def premise_division_rates(
    incidents: Incidents, definition: ArmedDefinition = ArmedDefinition.BY_DESCRIPTION
) -> DataFrame:
    """Compute weapon rates per `premise` and `division`, including null groups.

    Premise codes that share a description are grouped together.
    """
    counts_df = incidents.describe(
        count_armed_incidents(incidents, definition, PREMIS.key, "division"), PREMIS
    )
    return aggregate_weapon_rates(
        counts_df.withColumnRenamed("premis_desc", "premise"), "premise", "division"
    )


def high_volume_weapon_rates(
    incidents: Incidents,
    definition: ArmedDefinition = ArmedDefinition.BY_DESCRIPTION,
    limits: Mapping[str, Threshold] = VOLUME_THRESHOLDS,
) -> DataFrame:
    """Return `premise_division_rates` for premises and divisions above their volume thresholds."""
    rates_df = premise_division_rates(incidents, definition)
    return filter_cells_by_group_size(rates_df, limits, "incidents").select(
        *rates_df.columns
    )


def rate_spread(
    incidents: Incidents, limits: Mapping[str, Threshold] = VOLUME_THRESHOLDS
) -> DataFrame:
    """Compute the range of each high-volume premise's weapon rate across large divisions."""
    by_premise = high_volume_weapon_rates(incidents, limits=limits).groupBy("premise")
    return by_premise.agg(
        F.count("*").alias("divisions"),
        F.min("weapon_rate").alias("min_rate"),
        F.max("weapon_rate").alias("max_rate"),
        F.expr("max(weapon_rate) - min(weapon_rate) AS spread"),
    )


def top_risk_premises(
    incidents: Incidents,
    top: int = 3,
    limits: Mapping[str, Threshold] = VOLUME_THRESHOLDS,
) -> DataFrame:
    """Return the `top` high-volume premises by weapon rate in large divisions.

    Ties are broken by premise name.
    """
    premise_rates_df = aggregate_weapon_rates(
        high_volume_weapon_rates(incidents, limits=limits), "premise"
    )
    rank = (
        F.row_number()
        .over(Window.orderBy(F.desc("weapon_rate"), "premise"))
        .alias("risk_rank")
    )
    ranked_df = premise_rates_df.select(
        "premise", rank, "incidents", "weapon_incidents", "weapon_rate"
    )
    return ranked_df.where(F.col("risk_rank") <= top)


def premise_intensity(
    incidents: Incidents,
    reliable: int = RELIABLE_PREMISE_THRESHOLD,
    large: int = LARGE_DIVISION_THRESHOLD,
) -> DataFrame:
    """Compare incident volume and weapon rate for each premise.

    `focus_rate` covers only divisions with more than `large` incidents.
    """
    rates_df = premise_division_rates(incidents)
    is_large_division = F.isnotnull("division") & (
        _window_sum("incidents", "division") > large
    )
    flagged_df = rates_df.withColumn("in_focus", is_large_division)
    focus_rate = F.expr(
        "sum(weapon_incidents) FILTER (WHERE in_focus) / sum(incidents) FILTER (WHERE in_focus)"
    )
    premise_rates_df = aggregate_weapon_rates(
        filter_not_null(flagged_df, "premise"), "premise", focus_rate=focus_rate
    )
    return premise_rates_df.select(
        "premise",
        "incidents",
        "weapon_incidents",
        "weapon_rate",
        F.rank().over(Window.orderBy(F.desc("incidents"))).alias("volume_rank"),
        (F.col("incidents") > reliable).alias("reliable"),
        "focus_rate",
    )


def risk_report(
    incidents: Incidents,
    premise_limit: int = DASHBOARD_PREMISE_THRESHOLD,
    large: int = LARGE_DIVISION_THRESHOLD,
) -> DataFrame:
    """Compute code-based weapon rates per premise and division, with volume threshold flags."""
    report_df = premise_division_rates(incidents, ArmedDefinition.BY_CODE).withColumns(
        {
            "premise_rate": _pooled_rate("premise"),
            "premise_kept": _window_sum("incidents", "premise") > premise_limit,
            "division_kept": _window_sum("incidents", "division") > large,
        }
    )
    return filter_not_null(report_df, "premise", "division")


def division_rates(
    incidents: Incidents, large: int = LARGE_DIVISION_THRESHOLD
) -> DataFrame:
    """Compute each division's `weapon_rate` (by description) and `recorded_rate` (by code)."""
    counts_df = count_armed_incidents(
        incidents.in_divisions(), ArmedDefinition.BY_DESCRIPTION, "division"
    )
    recorded_count = F.sum(F.col("incidents") * weapon_flag_by_code("weapon_used_cd"))
    total_count = F.sum("incidents")
    return aggregate_weapon_rates(
        counts_df,
        "division",
        recorded_rate=recorded_count / total_count,
        large=total_count > large,
    )


def rate_intervals(incidents: Incidents, z: float = 1.96) -> DataFrame:
    """Compare each premise code's division rate with its citywide rate using a Wilson interval."""
    lower_bound, upper_bound = wilson_interval("weapon_incidents", "incidents", z)
    intervals_df = _premise_code_rates(incidents).withColumns(
        {
            "rate_low": lower_bound,
            "rate_high": upper_bound,
            "city_rate": _pooled_rate("premis_cd"),
        }
    )
    return intervals_df.selectExpr(
        "*",
        """CASE WHEN rate_low > city_rate THEN 'higher'
                WHEN rate_high < city_rate THEN 'lower'
                ELSE 'unclear' END AS verdict""",
    )


def premise_adjusted_rates(incidents: Incidents) -> DataFrame:
    """Compare each division's armed incident count with the count expected from its premise mix."""
    rates_df = _premise_code_rates(incidents).withColumn(
        "city_rate", _pooled_rate("premis_cd")
    )
    divisions_df = aggregate_weapon_rates(
        rates_df, "division", expected_incidents=F.expr("sum(incidents * city_rate)")
    )
    risk_ratio = F.try_divide("weapon_incidents", "expected_incidents")
    return divisions_df.drop("weapon_rate").withColumn("risk_ratio", risk_ratio)


def rate_shift(incidents: Incidents, years: YearRange | None = None) -> DataFrame:
    """Decompose the year-over-year change in each division's code-based weapon rate.

    `mix_effect` is the part of `change` due to shifts in the premise mix, and `rate_effect` is the
    part due to rate changes within premises (Kitagawa, 1955). A premise present in only one of the
    two years contributes to the mix effect.
    """
    group_cols = ("division", "year", "premis_cd")
    counts_df = count_armed_incidents(
        incidents.in_divisions().dated(years), ArmedDefinition.BY_CODE, *group_cols
    )
    rates_df = with_share(
        aggregate_weapon_rates(counts_df, *group_cols),
        "incidents",
        within=["division", "year"],
    )

    def get_lagged_value(column: str, years_back: int) -> Column:
        return F.max(F.when(F.col("years_back") == years_back, F.col(column)))

    # Emit each row for its own year and the next, so consecutive years can be compared.
    exploded_df = rates_df.withColumn("years_back", F.explode(F.lit([0, 1])))
    year_pairs_df = (
        exploded_df.withColumn("year", F.col("year") + F.col("years_back"))
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(get_lagged_value("share", 0)).alias("mix"),
            F.zeroifnull(get_lagged_value("share", 1)).alias("mix_before"),
            F.min_by("weapon_rate", "years_back").alias("rate"),
            F.max_by("weapon_rate", "years_back").alias("rate_before"),
        )
    )
    effects_df = year_pairs_df.groupBy("division", "year").agg(
        F.expr("sum(mix) > 0 AND sum(mix_before) > 0").alias("has_both_years"),
        F.expr("sum(mix * rate)").alias("weapon_rate"),
        F.expr("sum(mix * rate - mix_before * rate_before)").alias("change"),
        F.expr("sum((mix - mix_before) * (rate + rate_before) / 2)").alias(
            "mix_effect"
        ),
        F.expr("sum((rate - rate_before) * (mix + mix_before) / 2)").alias(
            "rate_effect"
        ),
    )
    return effects_df.where("has_both_years").drop("has_both_years")


def _incidents_with_descriptions(
    incidents: Incidents, dimension: Dimension
) -> DataFrame:
    """Left-join a dimension's descriptions onto the incident rows.

    The descriptions are materialized so their size is known when deciding whether to broadcast.
    """
    descriptions_df = broadcast_if_small(materialize(incidents.descriptions(dimension)))
    return incidents.rows.join(descriptions_df, dimension.key, "left")


def _premise_code_rates(incidents: Incidents) -> DataFrame:
    group_cols = ("premis_cd", "division")
    return aggregate_weapon_rates(
        count_armed_incidents(
            incidents.in_divisions(), ArmedDefinition.BY_CODE, *group_cols
        ),
        *group_cols,
    )


def _window_sum(column: str, partition_col: str) -> Column:
    return F.sum(column).over(Window.partitionBy(partition_col))


def _pooled_rate(partition_col: str) -> Column:
    return _window_sum("weapon_incidents", partition_col) / _window_sum(
        "incidents", partition_col
    )
