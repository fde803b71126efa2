"""Standard reports: trends, areas, offences, weapons, victims and outcomes."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.analytics.incidents import Incidents
from blotter.analytics.weapons import (
    ArmedDefinition,
    count_armed_incidents,
    aggregate_weapon_rates,
)
from blotter.functions.codes import (
    OFFENCE_COLUMNS,
    distinct_offence_codes,
    weapon_flag_by_description,
)
from blotter.functions.dates import SATURDAY, SUNDAY, year_before
from blotter.functions.statistics import coefficient_of_variation
from blotter.operators.dedupe import top_n_per_key
from blotter.operators.frames import grand_total, with_share
from blotter.sources.scratch import checkpoint
from blotter.warehouse.dimensions import (
    AREA,
    CRIME,
    DATE,
    PREMIS,
    WEAPON,
    build_age_dimension,
)
from blotter.warehouse.star import Star


def trend_over_time(incidents: Incidents) -> DataFrame:
    """Return citywide incident counts per calendar month, with year-over-year growth."""
    return (
        incidents.dated()
        .count_by("year", "month")
        .withColumn("year_before", year_before("incidents", "month"))
        .withColumn("growth", F.expr("incidents / year_before - 1"))
    )


def area_comparison(incidents: Incidents) -> DataFrame:
    """Return the incident count and share per division (including null)."""
    return with_share(incidents.count_by("division"), "incidents")


def weapon_usage(incidents: Incidents) -> DataFrame:
    """Return the incident count and share per weapon code, with its canonical description."""
    counts = with_share(incidents.count_by("weapon_used_cd", WEAPON.key), "incidents")
    usage = incidents.describe(counts, WEAPON)
    return usage.select("weapon_used_cd", "weapon_desc", "incidents", "share")


def victim_demographics(incidents: Incidents) -> DataFrame:
    """Return the incident count and share per age band and raw sex and descent values."""
    counts = incidents.count_by("age_group_key", "vict_sex", "vict_descent")
    age_bands = F.broadcast(build_age_dimension(counts.sparkSession))
    labelled = with_share(counts, "incidents").join(age_bands, "age_group_key", "left")
    return labelled.select(
        "age_group_label", "vict_sex", "vict_descent", "incidents", "share"
    )


def age_band_usage(incidents: Incidents, age_bands: DataFrame) -> DataFrame:
    """Return each age dimension row with its incident count and minimum and maximum victim age."""
    usage = incidents.rows.groupBy("age_group_key").agg(
        F.count("*").alias("incidents"),
        F.min("vict_age").alias("youngest"),
        F.max("vict_age").alias("oldest"),
    )
    return age_bands.join(usage, "age_group_key", "left").fillna(0, ["incidents"])


def weekend_vs_weekday(incidents: Incidents) -> DataFrame:
    """Return weekend and weekday totals, and daily averages over the days with incidents."""
    is_weekend = F.col("day_of_week").isin(SATURDAY, SUNDAY)
    return (
        incidents.dated()
        .count_by(
            "date_occ",
            F.when(is_weekend, "weekend").otherwise("weekday").alias("day_type"),
        )
        .groupBy("day_type")
        .agg(F.sum("incidents").alias("incidents"), F.count("*").alias("days"))
        .withColumn("incidents_per_day", F.expr("incidents / days"))
    )


def status_by_offence(incidents: Incidents) -> DataFrame:
    """Return the distribution of case statuses for each offence."""
    return with_share(
        incidents.count_by("crm_cd", "status"), "incidents", within=["crm_cd"]
    )


def top_offences(incidents: Incidents, top: int = 5) -> DataFrame:
    """Return the `top` most frequent offences per division.

    `concentration` is the offence's share in the division divided by its citywide share.
    """
    counts = checkpoint(
        incidents.in_divisions().count_by("division", "crm_cd", CRIME.key)
    )
    city_count = F.sum("incidents").over(Window.partitionBy(CRIME.key))
    city_shares = counts.withColumn(
        "city_share", city_count / grand_total(counts, "incidents")
    )
    shares = with_share(city_shares, "incidents", within=["division"])
    order_by = [F.desc("incidents"), "crm_cd", CRIME.key]
    top_ranked = top_n_per_key(shares, ["division"], order_by, top, "offence_rank")
    return incidents.describe(top_ranked, CRIME).selectExpr(
        "division",
        "offence_rank",
        "crm_cd",
        "crm_cd_desc",
        "incidents",
        "share",
        "share / city_share AS concentration",
    )


def offence_pairs(incidents: Incidents) -> DataFrame:
    """Count pairs of offences that co-occur on a report and compute their `lift`.

    Reports with the same codes are pre-aggregated. Four codes produce at most six pairs.
    """
    codes = F.array_sort(distinct_offence_codes())
    counts = incidents.count_by(*OFFENCE_COLUMNS).select(
        codes.alias("codes"), "incidents"
    )
    baskets = checkpoint(counts).where("size(codes) > 0")

    code_cols = [F.get("codes", i) for i in range(len(OFFENCE_COLUMNS))]
    candidates = [
        F.struct(a.alias("code_a"), b.alias("code_b"))
        for a, b in combinations(code_cols, 2)
    ]
    pair_counts = (
        baskets.select(F.inline(F.array(*candidates)), "incidents")
        .where("code_b IS NOT NULL")
        .groupBy("code_a", "code_b")
        .agg(F.sum("incidents").alias("incidents"))
    )
    code_counts = (
        baskets.withColumn("code", F.explode("codes")).groupBy("code").sum("incidents")
    )
    lift = F.expr("incidents / incidents_a / incidents_b") * grand_total(
        baskets, "incidents"
    )
    return (
        pair_counts.join(code_counts.toDF("code_a", "incidents_a"), "code_a")
        .join(code_counts.toDF("code_b", "incidents_b"), "code_b")
        .select(*pair_counts.columns, "incidents_a", "incidents_b", lift.alias("lift"))
    )


def division_scorecard(incidents: Incidents) -> DataFrame:
    """Return the incident count, recorded weapon rate and volatility per division and year."""
    group_cols = ("division", "year", "month")
    monthly = aggregate_weapon_rates(
        count_armed_incidents(
            incidents.in_divisions().dated(), ArmedDefinition.BY_CODE, *group_cols
        ),
        *group_cols,
    )
    volatility_index = coefficient_of_variation("incidents")
    yearly = aggregate_weapon_rates(
        monthly, "division", "year", volatility_index=volatility_index
    )
    return yearly.drop("weapon_incidents")


def incident_cube(star: Star) -> DataFrame:
    """Build a cube by year, division and premise; `by_*` flags distinguish subtotals from nulls.

    The fact table is aggregated once at the finest grain, and only those counts are rolled up.
    """
    cube_cols = ("year", "division", "premise")
    facts = star.view(DATE, AREA, PREMIS, WEAPON)
    base_counts = (
        facts.withColumnsRenamed({"area_name": "division", "premis_desc": "premise"})
        .groupBy(*cube_cols)
        .agg(
            F.count("*").alias("facts"),
            F.sum(weapon_flag_by_description("weapon_desc")).alias("armed"),
        )
    )
    grouping_flags = {f"by_{column}": F.grouping(column) == 0 for column in cube_cols}
    cube = base_counts.cube(*cube_cols).agg(
        *(flag.alias(name) for name, flag in grouping_flags.items()),
        F.sum("facts").alias("incidents"),
        F.sum("armed").alias("weapon_incidents"),
    )
    weapon_rate = F.expr("weapon_incidents / incidents").alias("weapon_rate")
    return cube.select(
        *grouping_flags, *cube_cols, "incidents", "weapon_incidents", weapon_rate
    )
