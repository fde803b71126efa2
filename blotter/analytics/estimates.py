"""Scalable incident summaries: distinct counts, quantiles, heavy hitters and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.analytics.incidents import Incidents
from blotter.functions.ages import is_known_age
from blotter.functions.codes import weapon_flag_by_code
from blotter.functions.columns import with_pushdown_barrier
from blotter.functions.dates import parse_date
from blotter.functions.places import has_valid_coordinates
from blotter.operators.frames import grand_total
from blotter.operators.quantiles import compute_discrete_quantiles
from blotter.operators.sampling import sample_per_group
from blotter.sources.scratch import materialize

AGE_PERCENTILES = {"p25": 25, "p50": 50, "p75": 75, "p90": 90}


def estimate_distinct_locations(reports: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct locations per area number and year, per area (null year) and overall.

    Builds a HyperLogLog sketch of 2^`precision` registers per area and year (about 1% standard
    error by default) and unions the sketches for the totals. Duplicates don't affect a sketch, so
    only sketches are shuffled, never report rows.
    """
    location_hash = F.xxhash64("lat", "lon")
    return (
        reports.where(F.isnotnull("area") & has_valid_coordinates())
        .withColumn("year", with_pushdown_barrier(F.year(parse_date("date_occ"))))
        .where("year IS NOT NULL")
        .groupBy("area", "year")
        .agg(F.hll_sketch_agg(location_hash, precision).alias("sketch"))
        .rollup("area", "year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("locations"))
    )


def victim_age_quantiles(incidents: Incidents) -> DataFrame:
    """Compute the exact quartiles and 90th percentile of victim age for each offence."""
    known_ages = incidents.where(is_known_age("vict_age")).rows
    return compute_discrete_quantiles(
        known_ages, ["crm_cd"], "vict_age", AGE_PERCENTILES, "incidents"
    )


def repeat_locations(incidents: Incidents, one_in: int = 1_000) -> DataFrame:
    """Return the locations that each account for more than 1/`one_in` of geolocated incidents."""
    counts = incidents.where(has_valid_coordinates()).count_by("lat", "lon")
    return counts.where(F.col("incidents") * one_in > grand_total(counts, "incidents"))


def stratified_sample(
    incidents: Incidents, per_division: int = 500, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample per division (including null), with a sampling `weight`."""
    weapon_flag = weapon_flag_by_code("weapon_used_cd").alias("weapon_flag")
    df = materialize(
        incidents.rows.select("dr_no", "division", "crm_cd", "premis_cd", weapon_flag)
    )
    return sample_per_group(df, "division", "dr_no", per_division, seed)
