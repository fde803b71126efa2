"""Clustering for planning: deployment locations and districts with similar seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.analytics.incidents import Incidents
from blotter.analytics.series import MONTHS
from blotter.functions.dates import YearRange
from blotter.functions.places import has_valid_coordinates
from blotter.operators.clustering import assign_to_centres, k_means
from blotter.sources.scratch import checkpoint, materialize

COORDINATE_COLUMNS = ("lat", "lon")


def demand_centres(incidents: Incidents, k: int = 20) -> DataFrame:
    """Cluster incident locations into `k` centres, each with its incident count and squared error.

    Centres are numbered in coordinate order. Incidents at the same location are aggregated into
    one point weighted by their count. This yields the same centres and bounds the cost of an
    iteration by the number of distinct locations.
    """
    location_counts = materialize(
        incidents.where(has_valid_coordinates()).count_by(*COORDINATE_COLUMNS)
    )
    centres = k_means(location_counts, COORDINATE_COLUMNS, k, weight="incidents")
    cluster_stats = (
        assign_to_centres(location_counts, COORDINATE_COLUMNS, centres)
        .groupBy("cluster")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum(F.col("incidents") * F.col("squared_error")).alias("squared_error"),
        )
    )
    centre_id = (F.col("cluster") + 1).alias("centre_id")
    coordinates = [
        F.get(F.lit([centre[i] for centre in centres]), "cluster")
        .cast("double")
        .alias(name)
        for i, name in enumerate(COORDINATE_COLUMNS)
    ]
    return cluster_stats.select(centre_id, *coordinates, "incidents", "squared_error")


def district_season_clusters(
    incidents: Incidents,
    k: int = 3,
    min_incidents: int = 24,
    years: YearRange | None = None,
) -> DataFrame:
    """Group reporting districts into `k` clusters by seasonal profile, and add their peak month.

    A profile is a district's twelve monthly counts divided by their mean, so it is independent of
    volume. Profiles are noisy, and without restarts an outlier often forms a singleton cluster.
    """
    filtered_incidents = incidents.dated(years).where("rpt_dist_no IS NOT NULL")
    monthly_sums_sql = ", ".join(
        f"sum(IF(month = {month}, incidents, 0))" for month in MONTHS
    )
    districts = (
        filtered_incidents.count_by("rpt_dist_no", "month")
        .groupBy("rpt_dist_no")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.expr(f"array({monthly_sums_sql}) AS season"),
        )
    )
    features = [f"shape_{month}" for month in MONTHS]
    profiles = checkpoint(
        districts.where(F.col("incidents") >= min_incidents).selectExpr(
            "rpt_dist_no",
            "incidents",
            "int(array_position(season, array_max(season))) AS peak_month",
            *(
                f"{len(features)} * season[{i}] / incidents AS {name}"
                for i, name in enumerate(features)
            ),
        )
    )
    centres = k_means(profiles, features, k, attempts=4, max_steps=40)
    return assign_to_centres(profiles, features, centres).drop(
        *features, "squared_error"
    )
