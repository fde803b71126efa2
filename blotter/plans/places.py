"""Spatial analysis jobs for incidents in the raw table."""

from pyspark.sql import DataFrame, SparkSession

from blotter.analytics import emerging, estimates, zones
from blotter.analytics.incidents import Incidents
from blotter.models import clusters
from blotter.plans.inputs import raw_incidents
from blotter.sources.inputs import read_raw, read_supplement


def risk_zone_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident volume and weapon rate for each grid cell and its neighbourhood."""
    return zones.risk_grid(raw_incidents(spark, data_dir))


def risk_zone_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent cells with many armed incidents into zones of any size and shape."""
    return zones.hot_zones(raw_incidents(spark, data_dir))


def emerging_risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and when armed incidents exceed the location and citywide seasonal baseline."""
    return emerging.emerging_zones(raw_incidents(spark, data_dir))


def supplemented_risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect emerging risk zones in the union of the raw table and the supplementary reports."""
    reports_df = read_raw(spark, data_dir).unionByName(read_supplement(spark, data_dir))
    return emerging.emerging_zones(Incidents.from_reports(reports_df))


def hot_spot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each year's hot spots predict the following year's armed incidents."""
    return zones.hot_spot_persistence(raw_incidents(spark, data_dir))


def place_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest addresses that account for half of each division's incidents."""
    return zones.place_concentration(raw_incidents(spark, data_dir))


def repeat_address_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which offences tend to recur at the same address within four weeks."""
    return zones.repeat_risk(raw_incidents(spark, data_dir))


def demand_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incident locations to select twenty deployment points."""
    return clusters.demand_centres(raw_incidents(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct address counts per area and year, per area and in total."""
    return estimates.estimate_distinct_locations(read_raw(spark, data_dir))


def approx_repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that each account for more than 0.1% of incidents with a known location."""
    return estimates.repeat_locations(raw_incidents(spark, data_dir))
